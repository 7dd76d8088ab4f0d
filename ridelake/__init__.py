"""ridelake: Spark jobs for ride-hail trip files.

The library lands monthly trip files into a year-folder lake, keeps an
auditable fetch ledger, normalises current trips into a month-partitioned
table and publishes wait, market-share and pickup-zone reports.  Every job is
a Spark DataFrame plan; nothing is collected to the driver except bounded
metadata such as the list of file deliveries.
"""

__version__ = "0.1.0"
