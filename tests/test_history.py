import os

import pytest
from helpers import assert_same

from tidemark.plans import history as ph
from tidemark.plans import reference_sql


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_historize_matches_reference_sql(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    assert_same(ph.historize(spark, tables), tables, reference_sql("historize"))
