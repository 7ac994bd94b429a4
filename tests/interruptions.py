"""Fault injection helpers for failing a job between table writes."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from kitledger.sources.table import Table
from kitledger.sources.warehouse import Warehouse
from tests.builders import collect_sorted


@contextmanager
def stopped_before_writing(folder_name: str, earlier_writes: int = 0) -> Iterator[None]:
    """Allow `earlier_writes` writes to the table in `folder_name`, then fail the next and assert the block raises."""
    original_write = Table._write
    allowed_writes = iter(range(earlier_writes))

    def write_or_fail(table: Table, *args) -> None:
        if (
            table.folder.endswith(f"/{folder_name}")
            and next(allowed_writes, None) is None
        ):
            raise RuntimeError("stopped by the test")
        original_write(table, *args)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(Table, "_write", write_or_fail)
        yield


def snapshot_warehouse(warehouse: Warehouse) -> dict[str, list[tuple]]:
    tables = {
        **warehouse.tables(),
        "rejects": warehouse.rejects,
        "quarantine": warehouse.quarantine,
    }
    return {name: collect_sorted(table.read()) for name, table in tables.items()}
