"""Cases in which a run must fail or keep what is there, rather than lose rows."""

import pytest
from pyspark.errors import AnalysisException
from pricebook.plans.warehouse import HeadMovedError, Warehouse
from pricebook.sources.tables import read_tables


def test_second_of_two_runs_from_one_commit_fails(spark, scratch, small_tables):
    book = Warehouse.create(spark, f"{scratch}/book", base=small_tables)
    first, second = book.begin("first"), book.begin("second")
    first.commit()
    with pytest.raises(HeadMovedError):
        second.commit()
    assert book.head().kind == "first"


def test_missing_required_table_is_an_error(spark, scratch):
    tables = read_tables(spark, f"{scratch}/nowhere")
    with pytest.raises(AnalysisException):
        tables["product"]
    assert tables["dummy_quote_price"].count() == 0
