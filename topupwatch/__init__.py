"""topupwatch: Spark jobs that monitor prepaid mobile top-ups.

Gateways log every top-up request and every result notification as a flat
JSON object.  The logs arrive as message-broker records and as archived
JSON-lines files.  This package decodes them once, enriches them with a
province dimension and builds the monitoring reports (daily overview,
per-hour and per-province volumes, success and failure rates, top
provinces) as plain DataFrame transforms that run unchanged in batch and in
Structured Streaming, plus the sinks that publish them replay-safely.

Layout:

* ``functions``  - column expressions (payload decoding, stamps, fees, rates)
* ``sources``    - readers for broker records, log files, dimension, offsets
* ``operators``  - record filters, the province lookup and the report transforms
* ``sinks``      - versioned upsert/append tables, counter hashes, offset ledger
* ``streaming``  - stream readers and the live, checkpointed report jobs
* ``plans``      - ready-to-run jobs over a folder of input tables
"""

__version__ = "0.1.0"
