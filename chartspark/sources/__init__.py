"""Data sources: typed tables, saved chart pages, crawl runs and staged batches."""
