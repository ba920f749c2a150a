"""Twelve invoice lines with one case of each data quality issue, plus a few sessions and events."""

from datetime import date

from tests.helpers import make_audition, make_title
from tests.helpers import make_invoice_line as line
from tests.helpers import make_product_event as event
from tests.worked_examples import growth

TABLES = growth.TABLES | {
    "invoice_lines": [
        *[line(1, "10001", 2, "2011-01-10", 5.0)] * 2,
        line(2, "10001", 2, "2011-02-10", 5.0, description="MUG "),
        line("C3", "10001", -2, "2011-12-01", 5.0),
        line("C4", "10002", 1, price=3.0, customer=2),
        line(5, "10003A", 4, "2010-12-09 23:59", 2.5, 2, description="BOWL"),
        line(6, "10003a", 1, "2010-12-10", 10.0, 2, description="\tBOWL "),
        line("C7", "M", -1, "2010-12-09", 10.0, 2, description="Manual"),
        line(8, "10004", -3, price=0.0, customer=None, description=None),
        line(9, "10004", 2, price=0.0, customer=None, description="sample"),
        line("A10", "B", price=-7.0, customer=None, description="debt"),
        line(11, "gift_20", price=20.0, customer=None, description="voucher"),
    ],
    "content_catalog": [make_title(), make_title()],
    "auditions": [
        *[make_audition(1, "2024-09-01", hours=2.05)] * 2,
        make_audition(
            2,
            "2024-09-02",
            hours=-0.51,
            title="unknown",
            user="u2",
            adult_content_flg=True,
        ),
        make_audition(3, "2024-09-02", hours=None, title=None),
        make_audition(4, "2024-09-02", adult_content_flg=None),
        make_audition(5, "2024-09-31", user=None),
    ],
    "product_events": [
        event("both", "registration", "2025-06-03", "test", platform="mobile"),
        *[event("both", "registration", "2025-06-03", "control")] * 2,
        event("both", "Registration", "2025-06-01", "test"),
        event("early", "first_deposit", "2025-05-02", None),
        event("early", "first_deposit", "2025-05-01", None, platform=None),
    ],
}
