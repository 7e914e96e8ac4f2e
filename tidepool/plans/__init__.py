"""Domain jobs: feed ingestion, live-commerce sales, reports, chat, web traffic, sensors and payments."""
