"""clicklake: a clickstream warehouse built on Spark DataFrames.

Raw browser, page, device and geo feeds land as text, are typed and
deduplicated with bad messages quarantined, are combined into event and
visit tables, and feed traffic, session, funnel and campaign marts, dashboard
figures, data-quality checks and metric alerts.

Every job is a DataFrame transformation; I/O sits at the edges
(``clicklake.sources``), whole runs live in ``clicklake.plans`` and the
continuous variants in ``clicklake.streaming``.
"""

__version__ = "0.1.0"
