"""Complete jobs over a folder of transaction tables.

Every public job takes ``(spark, data_dir)`` -- ``data_dir`` holding
``txn_train.parquet``, ``txn_test.parquet``, ``txn_feed.parquet`` and
``model_grid.parquet`` -- and returns a DataFrame.  Jobs that write tables,
models or stream checkpoints put them below :func:`txnrisk.plans.common.work_dir`.
"""
