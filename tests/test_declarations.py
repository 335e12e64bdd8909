"""Declared event types: which changes are accepted, and what happens to undeclared columns."""

from __future__ import annotations

import pytest
from pyspark.sql import types as T
from commitlens.operators import declarations

TAIL = "block_number long not null, transaction_hash string not null, landed_at timestamp not null, log_index "
FIRST = TAIL + "int not null"


@pytest.mark.parametrize("changed", [
    TAIL + "smallint not null", TAIL + "string not null", TAIL + "int not null, added int not null", "block_number long not null"])
def test_changes_that_stored_rows_do_not_fit_are_refused(spark, changed):
    with pytest.raises(declarations.Refused):
        declarations.check_change(T.StructType.fromDDL(FIRST), T.StructType.fromDDL(changed))
