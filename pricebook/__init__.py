"""Price book: keeps product, list-price and customer-quote tables in step
with an ERP source, as Spark jobs over DataFrames."""

__version__ = "0.1.0"
