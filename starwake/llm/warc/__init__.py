"""Web archives (WARC, ISO 28500): a Spark data source that reads them, and a job that writes them."""
