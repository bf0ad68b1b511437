"""Structured Streaming jobs: landed files in, maintained tables out.

Sources are folders that receive Parquet files in landing order.  Each
micro-batch is applied with ``foreachBatch`` through the same idempotent
merge as the batch jobs, and progress lives in the query's checkpoint, so a
stopped or failed query resumes where it left off: a micro-batch that was
cut short is replayed and changes nothing twice.
"""
