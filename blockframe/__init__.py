"""blockframe: EVM chain analytics as Spark DataFrame jobs.

Raw extracts (blocks, transactions, logs, native transfers, contract
creations) become typed tables; event logs become token and AMM event tables;
rollups give exact 256-bit balances, daily pool volumes and per-account
summaries; enrichment attaches token and pool metadata; Structured Streaming
keeps the event and rollup tables current as new blocks arrive.
"""

__version__ = "0.1.0"
