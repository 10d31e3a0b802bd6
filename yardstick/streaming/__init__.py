"""Structured Streaming jobs over landing folders of Parquet files.

Each job reads its landing folder with a fixed schema, keeps its progress and state in a
checkpoint folder, and runs with the ``availableNow`` trigger: it processes everything that has
landed, in as many micro-batches as the ``max_files_per_trigger`` setting gives, and stops.
Running it again with the same checkpoint resumes after the last committed batch.

Aggregations are written per micro-batch into a folder named by the batch id, replacing that
folder if the batch is replayed after a failure, so nothing is applied twice. For large state,
configure ``spark.sql.streaming.stateStore.providerClass`` to the RocksDB state store.
"""
