"""Data sources and sinks: tables, CSV files, the review topic and the result stores."""
