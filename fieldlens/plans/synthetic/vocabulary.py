"""Value pools and templates for synthetic data. People, brands and towns are fictional."""

from __future__ import annotations

from typing import NamedTuple


class ConceptSentence(NamedTuple):
    """A sentence template for a ``concept``, with the glossary ``phrase`` that it contains."""

    concept: str
    phrase: str
    sentence: str


# Labels as they appear in the source systems, including spelling variants.
SPECIALTIES = (
    "Endocrinology",
    "Cardiology",
    "General Practice",
    "Diabetology",
    "Internal Medicine",
    "Nephrology",
)
COUNTRY_SPELLINGS = {
    "Denmark": ("Denmark", "denmark", "DK", "Danmark"),
    "Sweden": ("Sweden", "sweden", "SE"),
    "Norway": ("Norway", "norway", "NO"),
    "Finland": ("Finland", "FI"),
}
TIER_SPELLINGS = {
    "Tier 1": ("A", "Tier 1", "tier1", "1"),
    "Tier 2": ("B", "Tier 2", "tier2", "2"),
    "Tier 3": ("C", "Tier 3"),
}
PRIORITY_SPELLINGS = {
    "High": ("High", "HIGH"),
    "Medium": ("Medium", "med"),
    "Low": ("Low", "LOW"),
}
REGIONS = ("Nordics", "DACH", "Benelux", "Iberia", "UK & Ireland")
NOTE_TYPES = ("Rep Call Note", "Medical Inquiry", "Market Access Note")

# Many prescribers share these few names, so a name must never be used as a key.
NAMES = (
    "Dr. Alvrun Teskmoen",
    "Dr. Brenja Ulmskar",
    "Dr. Dagvor Renholdt",
    "Dr. Eskvild Porrasmo",
    "Dr. Gunvei Saltronn",
    "Dr. Hedvar Molnvik",
    "Dr. Ilmatte Korpelund",
    "Dr. Jorvald Nesselby",
    "Dr. Livrid Askemyr",
    "Dr. Oddveig Tranemaki",
    "Dr. Runvor Fjeldrup",
    "Dr. Torlind Vesmark",
)

# Two prescribed brands also have lowercase variants. One brand is mentioned in text but never
# prescribed, and three are prescribed but never mentioned.
PRODUCT_SPELLINGS = {
    "Aldivane": ("Aldivane", "aldivane"),
    "Brenzolia": ("Brenzolia", "brenzolia"),
    "Corvaset": ("Corvaset",),
    "Delmivor": ("Delmivor",),
    "Estrelix": ("Estrelix",),
    "Fyrnatide": ("Fyrnatide",),
    "Glavendo": ("Glavendo",),
    "HexaPrand": ("HexaPrand",),
}
DISCUSSED_PRODUCTS = (
    "Aldivane",
    "Brenzolia",
    "Corvaset",
    "Delmivor",
    "Estrelix",
    "Istrovel",
)
COMPETITORS = ("Marzuvia", "Nolpreda", "Oxtavin", "Prevuline")
CITIES = (
    "Askelund",
    "Birkevåg",
    "Dalsmyra",
    "Elvestrøm",
    "Fjällhamn",
    "Granvåg",
    "Holmskov",
    "Isoranta",
    "Järvelund",
    "Kvistrup",
)
QUARTERS = ("Q1", "Q2", "Q3", "Q4")

# Each note consists of one opener, one theme, one detail and one action.
OPENERS = (
    "A fire drill left {name} and me talking in the car park.",
    "{name} is packing boxes, because the practice moves to {city}.",
    "The records system was down, so {name} answered everything from memory.",
    "{name} retires after {quarter} and is deciding what to hand over.",
    "A burst pipe has put {name} and the whole {specialty} wing in a cabin.",
    "{name} spotted a misprint in our dosing card and kept a copy for me.",
    "{name} is just home from a year as a ship's doctor.",
    "The medicine fridge failed last night, and {name} was still counting the loss.",
    "{name} is writing exam questions for the {specialty} students.",
    "The {city} ferry was cancelled, which emptied the waiting room of {name}.",
    "{name} has been put in charge of the clinic's internal audit.",
    "I returned the umbrella that {name} had lent me.",
)
THEMES = (
    ConceptSentence(
        "initiation", "getting started", "We talked about getting started on {product}."
    ),
    ConceptSentence(
        "device_usability",
        "injector",
        "Older hands struggle with the {product} injector.",
    ),
    ConceptSentence(
        "comparative_data",
        "comparison",
        "Is waiting for a comparison with {competitor}.",
    ),
    ConceptSentence(
        "competitive_pressure",
        "rival",
        "Our rival {competitor} gets most new starts here.",
    ),
    ConceptSentence(
        "switching",
        "changeover",
        "Is wary of a changeover from {competitor} to {product}.",
    ),
    ConceptSentence(
        "side_effects",
        "nausea",
        "Several people felt nausea while stepping up {product}.",
    ),
    ConceptSentence(
        "formulary", "formulary", "The formulary board has still not listed {product}."
    ),
    ConceptSentence(
        "prior_authorisation",
        "pre approval",
        "Each {product} start waits for pre-approval.",
    ),
    ConceptSentence(
        "stockout",
        "shortage",
        "A shortage of {product} has left the pharmacy empty-handed.",
    ),
    ConceptSentence(
        "cardiovascular_outcomes",
        "cardiac",
        "Likes {product} for those with cardiac risk.",
    ),
    ConceptSentence(
        "paediatric_safety",
        "children",
        "Wonders how long children may stay on {product}.",
    ),
    ConceptSentence(
        "adherence",
        "skipped doses",
        "Skipped doses are undoing the benefit of {product}.",
    ),
    ConceptSentence(
        "real_world_evidence",
        "registry",
        "Would trust a registry on {product} over trials.",
    ),
    ConceptSentence(
        "reimbursement", "subsidy", "Without a subsidy few can afford {product}."
    ),
)
DETAILS = (
    "An interpreter is needed for {patients} patients on the list.",
    "Rota work offshore keeps some of them away for {weeks} weeks at a time.",
    "The lift is out of order for {weeks} weeks, so frail people are seen at home.",
    "A walking club in {city} has drawn {patients} patients.",
    "Used needles keep turning up in the household waste.",
    "The print on the carton is too small for {patients} patients.",
    "Evening opening hours start in {quarter}.",
    "Blood samples now travel to {city} by bus and come back a day later.",
    "The {specialty} waiting room is getting a screen for health films.",
    "Summer visitors add {patients} patients who left their medicine at home.",
)
ACTIONS = (
    ConceptSentence(
        "demonstration", "practice device", "I will bring a practice device."
    ),
    ConceptSentence("data_pack", "trial summaries", "I owe them the trial summaries."),
    ConceptSentence(
        "recontact", "ring again", "Agreed that I ring again later in the year."
    ),
    ConceptSentence(
        "webinar", "online seminar", "Signed them up for the online seminar."
    ),
    ConceptSentence(
        "payer_escalation", "payer desk", "Handing this to our payer desk."
    ),
    ConceptSentence(
        "speaker_programme", "give a talk", "Could be asked to give a talk."
    ),
    ConceptSentence(
        "medical_affairs",
        "medical adviser",
        "A medical adviser should take it from here.",
    ),
    ConceptSentence("no_action", "nothing owed", "Nothing owed on either side."),
    ConceptSentence(
        "nurse_training", "coach the nurses", "We set a date to coach the nurses."
    ),
    ConceptSentence("follow_up", "next visit", "Next visit in {weeks} weeks."),
    ConceptSentence(
        "economic_data", "cost figures", "They need cost figures for their region."
    ),
    ConceptSentence("patient_support", "helpline", "Left leaflets about the helpline."),
)

# Templates for rep questions, each mapped to the tool expected to answer it.
QUESTIONS = {
    "What is their {product} volume?": "metrics",
    "How many prescriptions so far, and what copay?": "metrics",
    "Show {product} units by month for top tier accounts in {region}.": "metrics",
    "How high is our penetration around here?": "metrics",
    "What have colleagues noted about {topic}?": "notes",
    "Did {topic} ever come up with {product}?": "notes",
    "Give me the {product} volume and any feedback on {topic}.": "both",
    "Where can I charge the car?": "none",
}

# Glossary phrases used to parse questions, keyed by kind and concept.
QUESTION_PHRASES = {
    "measure": {
        "volume": ("volume", "units"),
        "prescriptions": ("prescriptions",),
        "copay": ("copay",),
        "penetration": ("penetration",),
        "reps": ("headcount",),
    },
    "dimension": {
        name: (f"by {name}",)
        for name in ("product", "tier", "specialty", "country", "territory", "month")
    },
    "tier": {
        "Tier 1": ("tier 1", "top tier"),
        "Tier 2": ("tier 2",),
        "Tier 3": ("tier 3",),
    },
    "cue": {"notes": ("notes", "noted", "feedback")},
}


def aliases() -> list[tuple[str, str, str]]:
    """Return sorted ``(kind, spelling, canonical)`` rows for all generated labels."""
    labels_by_kind = {
        "country": COUNTRY_SPELLINGS,
        "tier": TIER_SPELLINGS,
        "priority": PRIORITY_SPELLINGS,
        "product": PRODUCT_SPELLINGS,
    }
    return sorted(
        {
            (kind, spelling.lower(), canonical)
            for kind, labels in labels_by_kind.items()
            for canonical, spellings in labels.items()
            for spelling in spellings
        }
    )


def glossary() -> list[tuple[str, str, str]]:
    """Return sorted ``(kind, phrase, concept)`` rows for all concepts in the generated text."""
    entities = {
        "product": {*PRODUCT_SPELLINGS, *DISCUSSED_PRODUCTS},
        "competitor": COMPETITORS,
        "city": CITIES,
        "region": REGIONS,
    }
    rows = [
        (kind, name.lower(), name) for kind, names in entities.items() for name in names
    ]
    for kind, templates in (("theme", THEMES), ("action", ACTIONS)):
        rows += [(kind, template.phrase, template.concept) for template in templates]
    for kind, concepts in QUESTION_PHRASES.items():
        rows += [
            (kind, phrase, name)
            for name, phrases in concepts.items()
            for phrase in phrases
        ]
    return sorted(rows)
