"""Small edge-case source tables, skewed so that one prescriber has a third of all rows.

All names, addresses, notes and questions are synthetic, and some are deliberately malformed.
"""

import random
from datetime import datetime, timedelta
from decimal import Decimal

from tests.support import days_ago, make_records

HOT_KEY = "HCP_00000001"
KNOWN_IDS = [f"HCP_{n:08d}" for n in range(2, 26)] + [
    "hcp_00000002",
    "HCP_123456789",
    "Å",
    " ",
]
NEW_IDS = ["HCP_00000090", "HCP_00000091", "HCP_00000092"]
MALFORMED_IDS = [
    None,
    "",
    "  ",
    "hcp 3",
    " HCP-004 ",
    "5",
    "_6",
    "HCP__7",
    "HCP_000",
    "HCP_8\n",
    "HCP_٣",
]

NAMES = [
    None,
    "",
    "Dr. Åsa Ørnvik",
    "Dr. Bo Lind-Ek",
    "  dr. CARL von Tier ",
    "Dr. Nausea Stock",
    "Dr. 𠮷田 Zed2",
    "---",
]
EMAILS = [
    None,
    "",
    "n/a",
    "a@x.example",
    " A@X.example ",
    "b@x.example",
    "c@d@y.example",
    "@",
]
TERRITORIES = [None, "T1", "T1", "T1", "T2", "T3", "T4", "T9", "t1"]
TIERS = [
    None,
    "A",
    "a ",
    "Tier 1",
    "Tier 1",
    "tier  1",
    "B",
    "Tier 3",
    "gold",
    "?",
    "Tier 4",
]
COUNTRIES = [
    None,
    "DK",
    " denmark",
    "Denmark",
    "NO",
    "Atlantis",
    "",
    "\tDK",
    "Dänmark",
    "Denmrk",
]
PRODUCTS = [
    None,
    "Alfa",
    "alfa",
    " ALFA ",
    "BetaMax",
    "betamax",
    "Two Words",
    "other",
    "",
]
REGIONS = [None, "Nordics", "Nordics", "DACH", "nordics"]
NOTE_TYPES = [None, "Rep Call Note", "Medical Inquiry"]
AGES_IN_DAYS = [
    -40,
    -1,
    0,
    0,
    1,
    30,
    89,
    90,
    91,
    120,
    179,
    180,
    540,
    541,
    730,
    731,
    759,
    760,
]

TEXT_FRAGMENTS = [
    *[
        "Dr. Åsa Ørnvik",
        "Dr. Bo Lind-Ek Third",
        "Dr. lower",
        "DR. BO",
        "ørnvik",
        "ØRNVIK's",
        "Lind",
    ],
    *[
        "von",
        "zed2",
        "𠮷田",
        "Lindy",
        "a@x.example",
        "B@X.example.",
        "x@y.z_b@x.example",
        "no@",
    ],
    *[
        "p3@x.example",
        "p4@x.example",
        "p5@x.example",
        "c@d@y.example",
        "🙂",
        "x²",
        "Ⅳ",
        "\n",
        "\t",
    ],
    *[
        "alfa",
        "ALFA",
        "BetaMax",
        "two words",
        "out of stock",
        "out-of  STOCK",
        "stock",
        "nausea",
    ],
    *[
        "again again again",
        "one two three four five",
        "rivalo duo",
        "Rivalo",
        "Nørre By",
        "by",
    ],
    *[
        "12 patients",
        "12345 patients",
        "007 weeks",
        "٣ weeks",
        "Q2",
        "q5",
        "q1,",
        "call back",
    ],
    *[
        "volume",
        "units",
        "said",
        "by tier",
        "tier 1",
        "nordic",
        "the",
        "the",
        "and",
        "what",
    ],
]

CONDITION_FRAGMENTS = [
    *[
        "alfa",
        "BetaMax",
        "two words",
        "tier 1",
        "nordic",
        "Denmark",
        "no",
        "CARDIOLOGY",
        "except",
    ],
    *[
        "excluding",
        "excluding",
        "last month",
        "last quarter",
        "last year",
        "last 1 days",
    ],
    *["last 90 days", "last 0 days", "last 1000 days", "in 2025", "in 2026", "in 2031"],
    *[
        "since spring",
        "trending down",
        "up or down",
        "declining",
        "which",
        "for",
        "the",
    ],
]

ALIASES = make_records(
    "kind spelling canonical",
    *[("tier", spelling, "Tier 1") for spelling in ("a", "tier 1")],
    *[("tier", "b", "Tier 2"), ("tier", "tier 3", "Tier 3"), ("tier", "gold", "Gold")],
    *[
        ("country", "dk", "Denmark"),
        ("country", "denmark", "Denmark"),
        ("country", "no", "Norway"),
    ],
    *[
        ("priority", "high", "High"),
        ("priority", "med", "Medium"),
        ("priority", "a", "High"),
    ],
    *[
        ("product", name.lower(), name)
        for name in ("Alfa", "BetaMax", "Two Words", "Unsold")
    ],
)

GLOSSARY = make_records(
    "kind phrase concept",
    *[("product", name.lower(), name) for name in ("Alfa", "BetaMax", "Two Words")],
    *[("theme", "out of stock", "stockout"), ("theme", "stock", "stockout")],
    *[("theme", "out-of-stock", "stockout"), ("theme", "nausea", "side_effects")],
    *[("theme", "again again", "echo"), ("theme", "never said", "silence")],
    *[("theme", "one two three four five", "counting"), ("theme", "?!", "wordless")],
    *[("action", "call back", "recontact"), ("action", "stock", "restock")],
    *[
        ("competitor", "rivalo", "Rivalo Duo"),
        ("competitor", "rivalo duo", "Rivalo Duo"),
    ],
    *[("city", "nørre by", "Nørre By"), ("city", "by", "By")],
    *[
        ("measure", "volume", "volume"),
        ("measure", "units", "volume"),
        ("cue", "said", "notes"),
    ],
    *[("dimension", "by tier", "tier"), ("tier", "tier 1", "Tier 1")],
    ("region", "nordic", "Nordics"),
)


def make_edge_case_tables(seed=1):
    """Generate all source tables as lists of dictionaries, keyed by table name."""
    rng = random.Random(seed)
    choice = rng.choice

    def skewed_hcp_id(other_ids):
        return HOT_KEY if rng.random() < 1 / 3 else choice(other_ids)

    def random_hcp_id():
        return skewed_hcp_id(KNOWN_IDS * 2 + NEW_IDS + MALFORMED_IDS)

    def random_text(max_fragments):
        if rng.random() < 0.1:
            return choice([None, "", "   ", "\n", "?!", "Dr. Åsa Ørnvik"])
        separators = [" ", " ", " ", ", ", ". ", "!\n ", "?", ".  "]
        return "".join(
            choice(TEXT_FRAGMENTS) + choice(separators)
            for _ in range(rng.randint(1, max_fragments))
        )

    def random_timestamp():
        offset = timedelta(
            days=choice([-400, -45, -1, 0, 0, 1, 29]), microseconds=choice([-1, 0, 5])
        )
        return datetime(2026, 6, 1) + offset

    def random_embedding():
        valid = [float(rng.randint(-3, 3)) for _ in range(32)]
        invalid = [None, [], valid[:16], [0.0] * 32, [*valid, 1.0]]
        invalid += [
            [bad_value, *valid[1:]] for bad_value in (None, float("nan"), float("inf"))
        ]
        return choice(
            [valid] * 20 + [[1.0] * 32, [3e38] * 32, [1e-40] * 32] * 2 + invalid
        )

    def random_profile():
        shared_email = f"p{rng.randint(0, 90)}@x.example"
        return {
            "hcp_full_name": choice(NAMES),
            "email": choice(EMAILS) if rng.random() < 0.3 else shared_email,
            "specialty": choice([None, "Cardiology", "Cardiology", "cardiology "]),
            "country": choice(COUNTRIES),
            "territory_id": choice(TERRITORIES),
            "hcp_tier": choice(TIERS),
            "onboarded_date": choice([None, days_ago(90), days_ago(90), days_ago(600)]),
        }

    master = [
        {"hcp_id": hcp_id, **random_profile()}
        for hcp_id in KNOWN_IDS + [skewed_hcp_id(KNOWN_IDS) for _ in range(40)]
    ]
    changes = [
        {
            "change_id": n,
            "hcp_id": skewed_hcp_id(KNOWN_IDS[:12] + NEW_IDS * 3 + [None, "hcp 3"]),
            "change_type": choice(
                ["upsert"] * 5 + ["delete", "delete", "UPSERT", None]
            ),
            **random_profile(),
            "changed_at": random_timestamp(),
            "received_at": random_timestamp(),
        }
        for n in rng.sample(range(-5, 200), 70)
    ]
    tables = {
        "hcp_master": master + rng.choices(master, k=15),
        "hcp_changes": changes + rng.choices(changes, k=10),
        "hcp_targeting": [
            {
                "hcp_id": hcp_id,
                "priority": choice([None, "High", "HIGH", "med", "urgent"]),
                "hcp_tier": choice(TIERS),
                "digital_engagement_score": choice(
                    [None, -1, 0, 33, 34, 66, 67, 100, 101, 2**31 - 1]
                ),
                "high_priority_obesity": choice([None, True, False]),
            }
            for hcp_id in [HOT_KEY, *KNOWN_IDS[4:], NEW_IDS[0]]
        ],
        "territory_performance": make_records(
            "territory_id region addressable_patients market_penetration active_reps",
            ("T0", "Iberia", None, None, None),
            ("T1", "Nordics", 2**31 - 1, Decimal("1.000"), 5),
            ("T2", "Nordics", 1000, Decimal("1.001"), 0),
            ("T3", "DACH", 0, Decimal("0.000"), -2),
            ("T4", "DACH", 70, Decimal("0.333"), 26),
            ("T5", "DACH", -5, Decimal("-0.100"), 3),
        ),
        "prescriptions": [
            {
                "prescription_id": f"RX_{n}",
                "hcp_id": random_hcp_id(),
                "product": choice(PRODUCTS),
                "prescription_date": days_ago(choice(AGES_IN_DAYS)),
                "quantity": choice([None, -3, 0, 1, 1, 5, 5, 10, 60, 61, 2**31 - 1]),
                "copay_amount": choice(
                    [None, *map(Decimal, ["-0.50", "20.00", "400.99", "999.99"])]
                ),
                "received_at": random_timestamp(),
            }
            for n in range(700)
        ],
        "field_notes": [
            {
                "note_id": f"N{n}",
                "doc_type": choice(NOTE_TYPES),
                "hcp_id": random_hcp_id(),
                "region": choice(REGIONS),
                "note_date": days_ago(choice(AGES_IN_DAYS)),
                "note_text": random_text(2000 if n == 7 else 14),
                "received_at": random_timestamp(),
            }
            for n in range(300)
        ],
        "note_vectors": [
            {"note_id": f"N{n}", "embedding": random_embedding()}
            for n in range(200, 330)
        ],
        "rep_questions": [
            {
                "question_id": n,
                "user_id": rng.randint(1, 9),
                "hcp_id": random_hcp_id(),
                "asked_at": random_timestamp(),
                "question_text": random_text(300 if n == 7 else 16),
                "expected_tool": choice([None, "metrics", "notes", "none", "Both"]),
            }
            for n in range(-10, 250)
        ],
        "saved_searches": [
            {
                "search_id": n,
                "query_text": random_text(4),
                "hcp_id": choice([None, None, None, HOT_KEY]),
                "doc_type": choice([None, *NOTE_TYPES]),
                "region": choice([None, None, *REGIONS]),
                "date_from": choice([None, None, days_ago(179)]),
                "date_to": choice([None, None, days_ago(30)]),
                "embedding": random_embedding(),
            }
            for n in range(25)
        ],
        "label_aliases": ALIASES,
        "glossary": GLOSSARY,
        "user_grants": [
            {
                "user_id": rng.randint(1, 8),
                "user_role": choice([None, "rep", "steward", "Steward", "manager"]),
                "region": choice([None, None, *REGIONS]),
                "territory_id": choice([None, None, *TERRITORIES]),
            }
            for _ in range(14)
        ],
    }
    tables["rep_questions"] += [
        {
            "question_id": n,
            "user_id": rng.randint(1, 9),
            "hcp_id": choice([None, random_hcp_id()]),
            "asked_at": random_timestamp(),
            "question_text": "Units "
            + " ".join(rng.choices(CONDITION_FRAGMENTS, k=n % 6)),
        }
        for n in range(1000, 1150)
    ]
    tables["search_owners"] = [
        {"search_id": n, "user_id": choice([None, *range(1, 10)])} for n in range(1, 27)
    ]
    tables["search_judgments"] = [
        {
            "judgment_id": n,
            "search_id": rng.randint(3, 26),
            "note_id": f"N{rng.randint(0, 340)}",
            "grade": choice([None, -1, 0, 0, 1, 2, 3, 4]),
        }
        for n in range(3000)
    ]
    return tables
