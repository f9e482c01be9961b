"""Golden dataset: three synthetic nightly deliveries covering each known data quality issue."""

from __future__ import annotations

import json
from datetime import date
from pathlib import Path

from coverbook.feeds import CLAIMS, CUSTOMERS, ENDORSEMENTS, PAYMENTS, POLICIES
from tests.datasets import write_landing_file

RUN_DATE = date(2025, 7, 15)

FIRST_NIGHT = {
    CUSTOMERS: """customer_id,customer_name,state,industry
1,Acme,IL,Retail
2,Birch,WI,Energy
3,Cedar,IL,NULL
""",
    POLICIES: """policy_id,customer_id,policy_type,effective_date,expiration_date,premium
10,1,Auto,2025-01-01,2025-12-31,1200.00
11,2,Auto,2025-01-01,2025-03-31,600.00
12,2,Marine,2025-06-01,2025-02-01,900.00
13,3,Cyber,2025-04-01,2026-03-31,300.00
14,99,Auto,2025-01-01,2025-12-31,100.00
""",
    CLAIMS: """claim_id,policy_id,claim_date,claim_amount,claim_status
200,10,2025-01-15,400.00," closed "
201,10,2025-02-20,100.00,Open
201,10,2025-02-25,150.00,Open
202,11,2025-03-01,500.00,pending
203,11,2025-03-02,70.00,Denied
204,999999,2025-03-03,10.00,Open
205,13,2025-05-01,80.00,Open
206,12,2025-05-06,25.00,Closed
207,10,2025-02-01,0.00,Open
""",
    PAYMENTS: """payment_id,policy_id,payment_date,payment_amount
100,10,2025-02-01,1000.00
101,10,2025-03-31,200.00
102,11,2025-04-01,300.00
103,11,2025-02-10,-500.00
104,12,2025-05-05,100.00
105,14,2025-02-02,50.00
106,10,not-a-date,1.00
""",
    ENDORSEMENTS: json.dumps(
        [
            dict(zip(ENDORSEMENTS.columns, values))
            for values in [
                (300, 10, "Coverage Increase", "2025-02-15", 75.0),
                (301, 12, "Cancellation", "2025-05-20", -150.0),
                (302, 14, "Coverage Decrease", "2025-02-03", -5.0),
                (303, 999999, "Coverage Increase", "2025-02-04", 5.0),
            ]
        ],
        indent=2,
    ),
}

# Night 2 renames a customer, adds a late-arriving one and invalidates a payment. Night 3 reverts it.
SECOND_NIGHT = {
    **FIRST_NIGHT,
    CUSTOMERS: FIRST_NIGHT[CUSTOMERS].replace("Acme", "Acme Two")
    + "99,Dune,OH,Retail\n",
    PAYMENTS: FIRST_NIGHT[PAYMENTS].replace("1000.00", "-1.00"),
}
NIGHTS = {1: FIRST_NIGHT, 2: SECOND_NIGHT, 3: FIRST_NIGHT}


def deliver_night(landing_dir: Path, day: int) -> str:
    """Write all five feed files for a delivery at 01:00 on the given day of July 2025."""
    for feed, text in NIGHTS[day].items():
        write_landing_file(landing_dir, feed, f"2025070{day}T0100", text)
    return str(landing_dir)
