"""End-to-end batch jobs that write tables: loading, maintenance and publishing."""
