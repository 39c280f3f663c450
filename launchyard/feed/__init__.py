"""Raw feed processing: page and record parsing, backups, and crawl inspection."""
