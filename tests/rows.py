"""Small feeds and stars that tests fill with made-up lines."""

import datetime as dt
from decimal import Decimal

from settlestar.operators import cleaning, star as star_ops
from settlestar.schema import FEED_SCHEMA

DEFAULTS = {
    "interchange_id": "1", "reporting_date": dt.date(2023, 1, 5), "card_number": "4000000000000001", "acquirer_network_group": "Net A", "merchant": "Shop",
    "usage_type": "Card Present", "product_type": "Debit", "settlement_amount": Decimal("100.00"), "interchange_revenue": Decimal("1.00"), "transaction_count": 1,
    "batch_id": "STL-1", "received_at": dt.datetime(2023, 1, 6, 1, 0),
}


def feed(spark, *lines):
    """Feed rows with the given values; whole numbers and texts of money become decimals."""
    money = ("settlement_amount", "interchange_revenue")
    full = [{**DEFAULTS, **{k: Decimal(str(v)) if k in money and v is not None else v for k, v in line.items()}} for line in lines]
    return spark.createDataFrame([tuple(r[f.name] for f in FEED_SCHEMA.fields) for r in full], FEED_SCHEMA)


def star(spark, *lines):
    """The star of lines that all may be loaded; ids are numbered where not given."""
    numbered = [{"interchange_id": str(n), **line} for n, line in enumerate(lines, 1)]
    return star_ops.build_star(cleaning.accepted(cleaning.prepare_feed(feed(spark, *numbered))))


def values(df, *columns):
    """The rows of a result, sorted, with money as text."""
    plain = lambda v: str(v) if isinstance(v, Decimal) else v
    return sorted((tuple(plain(r[c]) for c in columns or df.columns) for r in df.collect()), key=lambda r: [(v is not None, str(v)) for v in r])
