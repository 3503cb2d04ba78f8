"""Audits and reports over the bronze table, its quarantine, the ledger, the job
configuration and the landing notification log. Each function takes DataFrames and
returns a DataFrame; nothing is collected to the driver."""
