"""Feed file ingestion: staging, typed fact tables and the daily job."""
