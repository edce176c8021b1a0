"""Data sources: Parquet directories, CSV exports, batch loads and change data capture (CDC) messages."""
