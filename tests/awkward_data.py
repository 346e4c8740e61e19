"""Generate small test extracts with a high proportion of edge cases.

All names, IDs, dates of birth and notes are synthetic, and the corrupt lines and segments are intentional.
Values are sampled from short lists so that ties, rounding midpoints and boundary values occur frequently.
"""

import random
from datetime import date, datetime

from claimbook.sources.feeds import FEEDS

PROVIDERS = [f"P{number:02d}" for number in range(36)]
MEMBERS = [f"M{number:02d}" for number in range(40)] + [""]
NUM_CLAIMS = 3_000

EDGE_CASE_DATES = [
    None,
    "",
    "soon",
    "2024",
    "2024-02-30",
    "0000-00-00",
    "0000-01-01",
    "2024-1-05",
    " 2024-01-05",
]
EDGE_CASE_DATES += [
    "2024-01-05\n",
    "2024-01-05T09",
    "03/04/2024",
    " 12/31/2024 ",
    "02/30/2024",
    "3/4/2024",
    "٢٠٢٤-٠١-٠٥",
]
EDGE_CASE_DATES += ["0001-01-01", "1582-10-10", "9999-09-30"]
STATUSES = ["PAID"] * 14 + ["DENIED"] * 4 + ["PENDING", "paid", "DENIED ", " ", None]
LOBS = ["MA"] * 8 + ["MCD"] * 4 + ["COM", "ma", "MA\t", "straße", "", None]
STATES = ["AZ"] * 6 + ["OR"] * 3 + [None] * 3 + ["az "]
CATEGORIES = [
    "prior_auth",
    "prior_auth",
    "duplicate",
    "coding_error",
    "Prior_Auth",
    "unlisted",
    "",
    None,
]
NOTES = [
    None,
    "",
    " ",
    ' said "no" ',
    "a,b",
    "back\\slash\\",
    '\\"',
    '"',
    '""',
    "two\nlines",
    "cr\rlf\r\nend\r",
    "\n",
]
NOTES += [
    "#remark",
    "﻿mark",
    "再提出 ✔",
    "tab\t",
    "\x00nul",
    "null",
    "x" * 70_000 + '"\n',
]


def generate_edge_case_extracts(seed=7):
    """Return generated rows for every extract, keyed by extract name."""
    rng = random.Random(seed)
    bronze = _claim_records(rng, range(0, 2 * 4_500, 2), NUM_CLAIMS)
    for row in bronze:
        row["load_timestamp"] = rng.choice([None, datetime(2025, 3, 9, 2, 30)])
    # Batch record_seq values interleave with those in bronze; some collide but carry different data.
    batch = _claim_records(rng, rng.sample(range(12_000), 400), NUM_CLAIMS + 500)
    for row in batch[:120]:
        row["service_date"] = "2025-06-30"
    return {
        "bronze_claims": _with_duplicates(rng, bronze),
        "claim_batch": _with_duplicates(rng, batch),
        "bronze_members": [_member(rng, member) for member in MEMBERS],
        "bronze_providers": [_provider(rng, provider) for provider in PROVIDERS],
        "provider_rosters": _rosters(rng),
        "claim_denials": _with_duplicates(rng, _notices(rng)),
        "denial_codes": [
            ("prior_auth", "CO-197", "No authorization", "correct_and_resubmit"),
            ("coding_error", "CO-16", "Wrong codes", "correct_and_resubmit"),
            ("duplicate", "CO-16", "Seen before", "write_off"),
        ],
        "ar_balances": [_balance(rng, i) for i in range(1_500)],
        "ar_closed": [_closed_balance(rng, i) for i in range(300)],
        "budget_lines": [
            _ledger_row(rng, "budget_line_id", "budget_amount", i) for i in range(160)
        ],
        "expense_postings": _with_duplicates(
            rng, [_ledger_row(rng, "posting_id", "amount", i) for i in range(220)]
        ),
        "landing_lines": _landing_lines(rng),
        "remittance_files": _remittance_files(
            rng, [row["claim_id"] or "" for row in bronze[:150]]
        ),
    }


def _with_duplicates(rng, rows):
    rows = rows + rng.choices(rows, k=len(rows) // 10)
    rng.shuffle(rows)
    return rows


def _random_date_string(rng):
    if rng.random() < 0.1:
        return rng.choice(EDGE_CASE_DATES)
    year = rng.choice([2023, 2024, 2024, 2024, 2025, 2025, 2025])
    month = rng.choice([1, 2, 4, 5] if year == 2025 else [1, 2, 3, 5, 7, 8, 11, 12])
    return date(year, month, rng.choice([1, 2, 15, 28])).isoformat()


def _claim_id(rng, num_claims=NUM_CLAIMS):
    return f"C{rng.randrange(num_claims)}"


def _claim_records(rng, record_seqs, num_claims):
    rows = []
    for record_seq in record_seqs:
        billed = rng.choice(
            ["100.00"] * 12
            + ["100.50", "0.01", "800.00", "12.25", "0.00", "-5.00", None]
        )
        provider = rng.choice([*PROVIDERS, "P00", "P00", "P00", "unknown", "p01", None])
        paid = rng.choice([billed] * 24 + ["0.00", "0.50", "-0.50", None])
        rows.append(
            {
                "claim_id": rng.choice(
                    [_claim_id(rng, num_claims)] * 40 + [None, "c1", "C1 "]
                ),
                "member_id": rng.choice([*MEMBERS, "unknown", None]),
                "provider_id": provider,
                "claim_type": rng.choice(["DME", "Inpatient", "dme", None]),
                "service_date": _random_date_string(rng),
                "submit_date": _random_date_string(rng),
                "billed_amount": billed,
                "allowed_amount": rng.choice([billed, billed, "90.00", None]),
                "paid_amount": None if provider == "P05" else paid,
                "member_liability": rng.choice(["0.00", "0.00", "2.50", None]),
                "claim_status": rng.choice(STATUSES),
                "denial_category": rng.choice(CATEGORIES),
                "lob": rng.choice(LOBS),
                "state": rng.choice(STATES),
                "record_seq": record_seq,
            }
        )
    return rows


def _member(rng, member_id):
    return {
        "member_id": member_id,
        "first_name": rng.choice(["Ada", " Zoë ", "", None]),
        "last_name": rng.choice(["Quill", "O'Test", None]),
        "date_of_birth": _random_date_string(rng),
        "state": rng.choice(STATES),
        "lob": rng.choice(LOBS),
        "plan_type": rng.choice(["HMO", None]),
        "enrollment_date": _random_date_string(rng),
        "is_active": rng.choice([True, False, None]),
    }


def _contract_terms(rng):
    return {
        "provider_tier": rng.choice(["tier_1"] * 6 + ["TIER_1", None]),
        "is_network": rng.choice([True, False, False, None]),
        "contract_rate_pct": rng.choice(["0.9000"] * 6 + ["1.0500", None]),
    }


def _provider(rng, provider_id):
    return {
        "provider_id": provider_id,
        "provider_name": rng.choice(["Same Name", 'The "Best", Ltd.', None]),
        "specialty": rng.choice(["Imaging"] * 5 + [None] * 5 + ["imaging"]),
        "state": rng.choice(STATES),
    } | _contract_terms(rng)


def _rosters(rng):
    rows = []
    for provider in PROVIDERS:
        terms = _contract_terms(rng)
        for day in (
            date(2023, 3, 2),
            date(2023, 3, 3),
            date(2024, 1, 15),
            date(2024, 8, 1),
            date(2025, 2, 28),
        ):
            terms = _contract_terms(rng) if rng.random() < 0.3 else terms
            if rng.random() < 0.75:
                rows.append({"provider_id": provider, "roster_date": day} | terms)
    return rows


def _notices(rng):
    edges = [
        (_claim_id(rng, 1_200), rng.choice([None, _claim_id(rng, 1_200), "dangling"]))
        for _ in range(1_000)
    ]
    edges += [(f"C{i}", f"C{i + 1}") for i in range(2_000, 2_070)]
    edges += [
        ("C2100", "C2100"),
        ("C2101", "C2102"),
        ("C2102", "C2103"),
        ("C2103", "C2101"),
        ("C2104", "C2102"),
    ]
    return [
        {
            "denial_id": f"D{i}",
            "claim_id": claim_id,
            "denial_date": _random_date_string(rng),
            "denial_category": rng.choice(CATEGORIES),
            "denial_amount": rng.choice(["100.00", "0.25", "-0.50", "33.33", None]),
            "appeal_date": rng.choice([None, _random_date_string(rng)]),
            "appeal_outcome": rng.choice(
                ["approved", "Approved", "denied", "pending", None]
            ),
            "lob": rng.choice(LOBS),
            "state": rng.choice(STATES),
            "resubmitted_claim_id": resubmitted_claim_id,
            "payer_note": (
                NOTES[i]
                if i < len(NOTES)
                else rng.choice(NOTES[:-1]) and rng.choice(NOTES[:-1])
            ),
        }
        for i, (claim_id, resubmitted_claim_id) in enumerate(edges)
    ]


def _balance(rng, row_id):
    return {
        "ar_id": f"A{row_id}",
        "claim_id": rng.choice([_claim_id(rng)] * 6 + ["C7", "C7", "unknown", None]),
        "provider_id": rng.choice([*PROVIDERS, "unknown", None]),
        "service_date": _random_date_string(rng),
        "balance_amount": rng.choice(
            ["10000.00", "10000.01", "25000.00", "0.50", "0.05", "0.00", "-0.50", None]
        ),
        "lob": rng.choice(LOBS),
        "state": rng.choice(STATES),
        "days_outstanding": rng.choice(
            [None, -3, 0, 30, 31, 60, 61, 90, 91, 120, 121, 121, 400, 400]
        ),
        "recovery_score": rng.choice(
            ["0.0000", "0.1000", "0.1999", "0.2000", "0.4999", "0.5000", "1.0000", None]
        ),
        "last_worked_date": _random_date_string(rng),
    }


def _closed_balance(rng, row_id):
    closed_date = rng.choice([date(2024, 12, 31), date(2025, 1, 1)])
    return _balance(rng, row_id) | {
        "closed_date": closed_date,
        "was_collected": rng.choice([True, False, None]),
    }


def _ledger_row(rng, id_column, amount_column, row_id):
    unmatched_department = (
        "Planned only" if id_column == "budget_line_id" else "Unplanned"
    )
    return {
        id_column: row_id,
        "fiscal_year": rng.choice([2024, 2024, 2024, 2025]),
        "fiscal_month": rng.randint(1, 12),
        "department": rng.choice(
            ["Billing", "billing", "Coding", "IT", unmatched_department]
        ),
        "cost_center_id": rng.choice([1, 2, 3, 4, 5, None]),
        amount_column: rng.choice(
            [
                "100.00",
                "100.00",
                "105.00",
                "105.01",
                "95.00",
                "0.50",
                "0.00",
                "-100.00",
                None,
            ]
        ),
        "posted_at": rng.choice(
            [
                datetime(2024, 2, 1),
                datetime(2024, 6, 30, 23, 59),
                datetime(2025, 8, 6),
                None,
            ]
        ),
    }


def _landing_lines(rng):
    strings = ["x"] * 40 + [
        "",
        '""',
        " padded ",
        '"a,b"',
        '"say ""hi"""',
        '""""',
        "é\\",
        "a\rb",
        "#",
    ]
    strings += ['"' + '""y' * 3_000 + '"', 'stray"quote', '"open', '"a"b']
    amounts = ["12.50"] * 30 + [
        "",
        '""',
        '"-7"',
        "0.5",
        "007",
        "1.005",
        "1e3",
        "$4.00",
        " 1",
        "1.",
        ".5",
        "+1",
        "9" * 17,
    ]
    booleans = ["true", "FALSE", '"True"', "", "yes", "t", " true"]
    rates = ["0.9", "1.0500", '"-0.1"', "", "10.5", "0.12345"]
    values_by_type = {
        "string": strings,
        "decimal(18,2)": amounts,
        "boolean": booleans,
        "decimal(5,4)": rates,
    }
    files = [
        ("claims", name)
        for name in (
            "a.csv",
            "_b 100%+ü.csv",
            "c=1/d:[x].csv",
            "header_only.csv",
            "e.csv",
        )
    ]
    files += [
        ("members", "m.csv"),
        ("providers", "p.csv"),
        ("Claims ", "unknown_feed.csv"),
        ("", ""),
    ]
    rows = []
    for index, (feed, name) in enumerate(files):
        schema = FEEDS.get(feed, FEEDS["claims"])
        header = ",".join(schema.names)
        lines = [
            ",".join(
                rng.choice(values_by_type[c.dataType.simpleString()]) for c in schema
            )
            for _ in range(120)
        ]
        lines += [
            "",
            "   ",
            header,
            "TRAILER,120",
            "," * (len(schema) - 1),
            "," * len(schema),
            lines[0] + "\r",
        ]
        first_line = {"e.csv": "," * 13, "m.csv": ""}.get(name, header)
        lines = [first_line] + (
            [] if name == "header_only.csv" else _with_duplicates(rng, lines)
        )
        for line_no, line in enumerate(lines, 1):
            landed_at = (
                datetime(2025, 7, 15, 23, 59)
                if index % 2 and line_no == 5
                else datetime(2025, 7, 16)
            )
            rows.append((name, line_no, feed, line, landed_at))
    rng.shuffle(rows)
    return rows


def build_remittance_file(
    segments, element_sep="*", component_sep=":", terminator="~", line_break=""
):
    """Build an X12 835 file with an ISA header, replacing `*` and `:` in the segments with the given delimiters."""
    all_segments = ["ISA*00*SENDER*RECEIVER*".ljust(104) + ":", *segments]
    delimiter_map = str.maketrans("*:", element_sep + component_sep)
    return "".join(
        segment.translate(delimiter_map) + terminator + line_break
        for segment in all_segments
    )


def _remittance_files(rng, claim_ids):
    def make_amount():
        return rng.choice(
            ["100", "80.00", "-80", "0", "-.5"] * 8
            + ["", "N/A", "1E3", "12.345", " 1", "1.", "9" * 17]
        )

    def make_segment():
        claim_id = rng.choice([*claim_ids, "", "unknown"])
        return rng.choice(
            [
                f"CLP*{claim_id}*{rng.choice(['1', '4', '22', '', '99'])}*{make_amount()}*{make_amount()}*{make_amount()}"
            ]
            * 4
            + [
                f"CAS*{rng.choice(['CO', 'CO', ''])}*197*{make_amount()}**16*{make_amount()}*1**{make_amount()}"
            ]
            * 3
            + [
                "SVC*HC:99213:25",
                "SVC*HC",
                f"PLB*1*2*WO*{make_amount()}*L6*{make_amount()}",
                "LX*1",
                "",
                "CLPX",
                "NM1*Zoë",
            ]
        )

    def make_transaction():
        payment_date = rng.choice(
            ["20250301", "20240105", "20250230", "2025-03-01", ""]
        )
        trace = f"TRN*1*{rng.choice([*range(40), ''])}*{rng.choice(['A', 'a', ''])}"
        body = [
            f"BPR*I*{make_amount()}*C*ACH{'*' * 12}{payment_date}",
            *[trace] * rng.choice([1, 1, 1, 0]),
            "N1*PR*PLAN",
        ]
        body += [make_segment() for _ in range(rng.randrange(25))]
        count = rng.choice(
            [len(list(filter(None, body))) + 2] * 4 + [f"0{len(body) + 2}", "x", ""]
        )
        return [
            "ST*835",
            *body,
            *[f"SE*{count}"] * rng.choice([1] * 9 + [0, 2]),
            *[make_segment()] * (rng.random() < 0.1),
        ]

    dialects = [
        ("*", ":", "~", "\r\n"),
        ("|", "\\", "!", ""),
        ("*", ">", "\n", ""),
        ("^", "<", "\r", "\n"),
    ]
    contents = [
        build_remittance_file(
            sum((make_transaction() for _ in range(12)), []), *dialect
        )
        for dialect in dialects * 3
    ]
    contents += [
        contents[0],
        contents[1][:900] + "\n" + contents[1][900:2000],
        contents[2][:60],
        "",
        "<html>",
    ]
    return [
        (file_id, datetime(2025, rng.choice([3, 4]), 1), content)
        for file_id, content in enumerate(contents)
    ]
