"""Voyage profitability analytics on Spark.

The package turns raw tanker-voyage exports (ERP tables, commercial tracker
workbooks and a broker e-mail feed) into a typed staging layer, a star schema
of laden and ballast voyage legs, voyage profit and loss with Time Charter
Equivalent (TCE), fleet reports and data-quality checks.

Every operator is a function from DataFrames to DataFrames built from
built-in Spark expressions, so Catalyst can prune columns, push filters into
the scans and plan the joins; Python runs on executors only where a workbook
has to be decoded.
"""

__version__ = "0.1.0"
