from tests.rows import row_multiset
from tidemere.runtime import create_small_df
from tidemere.tables import KeyedTable, TableSpec


def test_quarantined_row_keeps_its_value_and_does_not_block_type_widening(spark, lake):
    table = KeyedTable(lake, TableSpec("shop", "item", ("id",), ranking="change_id"))
    table.merge(
        create_small_df(
            spark,
            [(1, 1, 5), (2, None, 2**60 + 1)],
            "change_id long, id long, price long",
        )
    )
    table.merge(
        create_small_df(
            spark,
            [(3, 2, 0.5), (4, None, 1.5)],
            "change_id long, id long, price double",
        )
    )
    assert row_multiset(table.read(), "id", "price") == {(1, 5.0): 1, (2, 0.5): 1}
    assert row_multiset(table.rejected.read(), "price", "price_as_double") == {
        (2**60 + 1, None): 1,
        (None, 1.5): 1,
    }
