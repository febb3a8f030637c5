"""lakeshore: table jobs for row security, WKT geometry, document extraction and
model-assisted email workflows, written as DataFrame and Column functions on Apache Spark."""

__version__ = "0.1.0"
