"""Chat-and-gift feed jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidepool.apps.feeds import chat_messages_rows, feed_envelopes, gift_rows
from tidepool.plans import chat, ingest


def chat_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word frequencies per one-minute window."""
    return chat.chat_word_count(chat_messages_rows(spark, data_dir))


def chat_count_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retract-and-add changelog of message counts per sender."""
    return chat.chat_count_changelog(chat_messages_rows(spark, data_dir))


def chat_count_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The changelog applied: final message count per sender."""
    return chat.materialize_changelog(chat.chat_count_changelog(chat_messages_rows(spark, data_dir)), ["from_id"])


def chat_gift_window_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chat-gift pairs of a room in the same offset two-second window."""
    return chat.chat_gift_window_join(chat_messages_rows(spark, data_dir), gift_rows(spark, data_dir))


def chat_gift_interval_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chats a gift's sender wrote within one second of the gift."""
    return chat.chat_gift_interval_join(chat_messages_rows(spark, data_dir), gift_rows(spark, data_dir))


def chat_gift_cogroup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chats then gifts per room and two-second window, comma-joined."""
    return chat.chat_gift_cogroup(chat_messages_rows(spark, data_dir), gift_rows(spark, data_dir))


def unified_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chats, gifts and commerce interactions in one schema."""
    inter = ingest.interaction_events(feed_envelopes(spark, data_dir, [ingest.INTERACTION_TYPE]))[0]
    return chat.unified_interactions(chat_messages_rows(spark, data_dir), gift_rows(spark, data_dir), inter)


def gift_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gifts, givers and revenue per room and hour."""
    return chat.gift_revenue(gift_rows(spark, data_dir))


def room_fan_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rooms grouped into communities that share chatting fans."""
    return chat.room_fan_components(chat_messages_rows(spark, data_dir))
