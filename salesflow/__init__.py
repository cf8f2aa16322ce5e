"""Order-to-invoice reporting and lot traceability on Spark.

The package turns a food maker's ERP extracts (orders, deliveries, invoices,
stock logs, lots and master data) into report datasets: the customer billing
dataset, the sales trace from order line to shipped lot, recall and exposure
reports, reconciliations and sales summaries. Every operator is a function from
DataFrames to a DataFrame built from Spark's own expressions.
"""

__version__ = "0.1.0"
