"""Edge-case rows for the business rules. All are synthetic, including the malformed ones."""

from collections.abc import Mapping, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.builders import InvoiceLine, make_arrow_table, to_datetime, line
from tillhouse.sources.inputs import INPUT_TABLES, input_path

HEADER = (
    "InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country"
)

EDGE_CASE_TEXTS = (
    'FRAME 7", RED',
    '"',
    '""',
    '"quoted"',
    "back\\slash\\",
    '\\"',
    "two\nlines",
    "two\r\nlines",
    "old\rline end",
    "\n",
    "\ttabbed\t",
    "\N{NO-BREAK SPACE}padded\N{NO-BREAK SPACE}",
    "\N{BYTE ORDER MARK}marked",
    "NULL",
    "#007",
    "茶具 🎁",
    "long " * 2_000 + "note",
)

LINES = [
    # Duplicates of one key that exercise each deduplication tie-breaker in turn.
    line("T1", quantity=None),
    line("T1", quantity=5, price=None),
    line("T1", quantity=5, price=2.0, customer=None),
    line("T1", quantity=5, price=2.0, customer=2),
    line("T1", quantity=5, price=2.0, country=None),
    line("T1", quantity=5, price=2.0, country="AA"),
    line("T1", quantity=5, price=2.0, country=" ZZ", description=None),
    line("T1", quantity=5, price=2.0, country=" ZZ", description="🎁"),
    line("T1", quantity=5, price=2.0, country=" ZZ", description="\N{FULLWIDTH TILDE}"),
    # An invalid row that outranks a valid duplicate.
    line("T2", quantity=9, price=0.0),
    line("T2", quantity=1),
    # Null and empty keys.
    line(None, None, None, quantity=2),
    line(None, None, None, quantity=3, customer=None, country=None, description=None),
    line("", "", country="", description="", price=90_000.0),
    line("T3", None, country=" ", price=90_000.0),
    InvoiceLine(*[None] * 8),
    # Customers with only a null date, a null invoice number, or an amount that rounds to zero.
    line("T4", time=None, customer=3),
    line(None, customer=4, country=None),
    line("T5", "DUST", price=0.001, customer=5, country="Nowhere"),
    # Half-cent rounding.
    line("T6", "PEN", quantity=3, price=0.145),
    line("T7", "PEN", price=1.005),
    line("T8", "PEN", quantity=-3, price=0.145),
    # Variants of the return prefix, and returns with null or unusual values.
    line("c9"),
    line(" C9"),
    line("C9", quantity=-1),
    line("C10", quantity=2, price=-1.0, customer=6, country=" Elsewhere "),
    line("C11", None, None, quantity=None, price=None, customer=None),
    line("C12", "UNSOLD", quantity=-(2**31), price=0.01),
    # A timestamp in the US Pacific DST gap, and an invoice that spans a year boundary.
    line("T13", time="2024-03-10 02:30:00.123456", country="uk\t"),
    line("T14", time="2023-12-31 23:59:59.999999", customer=7),
    line("T14", time="2024-01-01 00:00", customer=8, country="France"),
    # A sale months before all others, and an anonymous sale after all others.
    line("T15", time="2022-08-31 12:00", customer=7),
    line("T16", time="2024-12-12 08:00", customer=None),
    # Outliers that are returned after exactly a day, just over a day, and before the sale.
    *(line(f"B{number}", "BOLT", quantity=2, customer=9) for number in range(10)),
    line("B10", "BOLT", "2024-03-09 12:00", quantity=500, customer=9),
    line("CB10", "BOLT", "2024-03-10 12:00", quantity=-500, customer=9),
    line("B11", "BOLT", "2024-03-09 12:00", quantity=600, customer=9),
    line("CB11", "BOLT", "2024-03-10 12:00:01", quantity=-600, customer=9),
    line("B12", "BOLT", "2024-03-09 12:00", quantity=700, customer=9),
    line("CB12", "BOLT", "2024-03-09 11:59", quantity=-700, customer=9),
    line("B13", "BOLT", None, quantity=800, customer=None),
    line("B14", "BOLT", quantity=52),
    *(line(text, text, description=text, price=5_000.0) for text in EDGE_CASE_TEXTS),
]

_EARLY = "2024-12-11 10:00"
_MIDDLE = "2025-01-15 10:00"
_LATE = "2025-02-16 10:00"

_MESSAGES = [
    # Later batches reassign a line's customer, and invalidate the only sale of a day and month.
    (_EARLY, line("F1", time="2024-12-10 10:00", customer=21)),
    (_LATE, line("F1", time="2024-12-10 10:00", quantity=2, customer=22)),
    (_EARLY, line("F2", time="2021-05-05 10:00", customer=23)),
    (_MIDDLE, line("F2", time="2021-05-05 10:00", quantity=9, price=0.0, customer=23)),
    (_LATE, line("F2", time="2021-05-05 10:00", quantity=2, customer=23)),
    # The latest sale overall is retracted, so the recency reference date moves backwards.
    (_EARLY, line("F3", time="2025-06-01 10:00", customer=None)),
    (_LATE, line("F3", time="2025-06-01 10:00", quantity=2, price=-1.0, customer=None)),
    # Duplicates of history: outranked on untrimmed country, outranked by an invalid row, retained.
    (_MIDDLE, line("T1", quantity=5, price=2.0, country="AB")),
    (_MIDDLE, line("T2", quantity=8)),
    (_LATE, line(None, None, None, quantity=4, customer=24, country=None)),
    # A late-arriving line merges two sessions at exactly the 30-minute gap; a third stays separate.
    (_EARLY, line("V1", time="2024-11-30 23:40", customer=25)),
    (_MIDDLE, line("V1", time="2024-12-01 00:40", customer=25, country="France")),
    (_MIDDLE, line("V2", time="2024-12-01 01:10:00.000001", customer=25)),
    (_LATE, line(None, time="2024-12-01 00:10", customer=25)),
    # Sent just over a day after its event time.
    (_EARLY, line("F4", time="2024-12-10 09:59:59.999999", country=None)),
    # Returns that arrive before their sale, across a DST transition.
    (_EARLY, line("CQ1", time="2024-11-03 12:00", quantity=-1, customer=26)),
    (_EARLY, line("CQ2", time="2024-11-03 12:00:01", quantity=-1, customer=26)),
    (_MIDDLE, line("CQ3", time="2024-11-02 12:01:59", quantity=None, customer=26)),
    (_LATE, line(None, time="2024-11-02 12:00", customer=26)),
    (_LATE, line("Q4", time="2024-03-10 02:30", customer=26)),
]

FEED = 2 * [
    (-number, to_datetime(sent_at), *row)
    for number, (sent_at, row) in enumerate(_MESSAGES, start=1)
]

CORRECTIONS = [
    (-1, to_datetime("2025-01-01"), *line("T1", quantity=7)),
    (-3, to_datetime("2025-01-02"), *line("T1", quantity=8)),
    (-2, to_datetime("2025-01-02"), *line("T1", quantity=1, customer=None)),
    (-4, to_datetime("2025-01-01"), *line("T2", quantity=4)),
    (-5, to_datetime("2025-01-01"), *line("T15", time="2022-08-31 12:00", quantity=0)),
    (
        -6,
        to_datetime("2025-01-01"),
        *line("T13", time="2024-03-10 02:30:00.123456", country=" uk\t "),
    ),
    (-7, to_datetime("2025-01-01"), *line(None, None, None, quantity=3)),
    (-8, to_datetime("2025-01-01"), *line("NEW", time="2020-01-01")),
    (-9, to_datetime("2025-01-01"), *line("C9", quantity=-5)),
]

_EXPORT = [
    "\N{BYTE ORDER MARK}" + HEADER,
    '1,007," FRAME 7"", RED ",2,2011-01-02 09:00:00,2.50,17850.0, UK ',
    "2,A\\,\\,-0,12/1/2010 8:26,1e2,-5,,1.5,2010,12,1,8,Wednesday",
    "",
    "   ",
    "\N{BYTE ORDER MARK}" + HEADER,
    ",,,,,,,",
    '"","","","1","2024-03-10 02:30:00","1","1",""',
    '3,A,7" TALL, 1,2023-02-30 09:00:00,1d,1.5,NULL',
    "#4,A,B,2147483648,13/1/2023 9:00,NaN,9223372036854775808,UK",
    "5,A,B,+1,2023-01-02 24:00:00,£2.50,1.00,UK",
    "6,A,B,1,2023-01-02,1,1,UK",
    '7,A,"CUT OFF, IN, THE, MIDDLE, OF, IT',
    "8;A;B;1;2023-01-02 09:00:00;1;1;UK",
    "9,A,B,1,2023-01-02 09:00:00,1,1,UK,checked",
    "END OF EXPORT",
]

EXPORTS = [
    *(
        ("_odd 100% a+b=c.csv", line_no, text)
        for line_no, text in enumerate(_EXPORT, start=1)
    ),
    ("only_header.csv", 1, HEADER),
]

ROWS_BY_TABLE = {
    "invoice_lines": LINES,
    "invoice_feed": FEED,
    "line_corrections": CORRECTIONS,
    "invoice_csv": EXPORTS,
    "row_limits": [("ODS_RETAIL", 0, 0)],
    "erasure_requests": [
        (-number, to_datetime("2024-12-01"), customer_id)
        for number, customer_id in enumerate(
            [LINES[0].customer_id] * 2 + [None, -404], start=1
        )
    ],
}


def write_tables(
    data_dir: Path, rows_by_table: Mapping[str, Sequence], base: str | None = None
) -> str:
    """Write each input table to ``data_dir``, prepending rows from directory ``base`` if given."""
    for name, columns in INPUT_TABLES.items():
        table = make_arrow_table(rows_by_table.get(name, []), columns)
        if base:
            base_table = pq.read_table(input_path(base, name)).cast(table.schema)
            table = pa.concat_tables([base_table, table])
        pq.write_table(table, input_path(str(data_dir), name))
    return str(data_dir)
