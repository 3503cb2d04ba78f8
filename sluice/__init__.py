"""sluice: incremental, audited loading of raw landed files into bronze Parquet tables.

* ``sluice.sources``   landing folders and the file manifest (hash, first bytes, header, footer)
* ``sluice.functions`` column expressions: formats, globs, names, stringify
* ``sluice.operators`` scans, record numbering, lineage, ledger, skip/recover/purge, chunks
* ``sluice.plans``     the load job, job configuration, reports over a folder of tables
* ``sluice.audit``     audits of tables, ledgers, landing logs and listings
* ``sluice.streaming`` notification-driven loading and arrival views
"""
