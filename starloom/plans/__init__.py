"""Jobs over the reseller tables, one function per job, each taking (spark, folder)."""
