"""riskmart: a PySpark library that turns messy language-catalogue deliveries into a
checked dimensional warehouse and ranked endangerment-rate reports.

Subpackages:
    functions  - Column-level cleaning, typing and rate expressions (JVM-side built-ins).
    sources    - Readers for the raw tables and the single-quote CSV dialect; CSV export/load.
    operators  - DataFrame operators: dedupe, audits, joins, dimension numbering, marts,
                 constraint checks, change application, tree resolution.
    plans      - End-to-end jobs and the named queries built from the operators.
    streaming  - Structured Streaming jobs that keep tables current as changes arrive.

Any query or job also runs from the command line: ``python -m riskmart NAME DATA OUT``.
"""

__version__ = "0.1.0"
