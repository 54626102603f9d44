"""Test reading CSV exports from a folder. All files, valid and malformed, are synthetic."""

import csv
import io
from pathlib import Path

import pytest
from tillhouse.errors import MalformedExportError
from tillhouse.feeds.loading import clean_feed
from tillhouse.sources.csv_folder import read_csv_chunks

ORDERS_HEADER = "OrderID,CustomerID,OrderDate,Status\n"


def test_missing_folder_raises_malformed_export_error(spark, tmp_path):
    with pytest.raises(MalformedExportError, match="no export"):
        read_csv_chunks(spark, str(tmp_path / "mistyped"))
