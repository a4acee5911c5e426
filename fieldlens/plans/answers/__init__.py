"""Jobs that answer questions from both metrics and notes, and cite their sources."""

from fieldlens.plans.answers.briefs import (
    answer_evidence,
    declining_prescribers_with_notes,
    pre_call_brief,
)
from fieldlens.plans.answers.declines import explain_declines
from fieldlens.plans.answers.governed import governed_answers
from fieldlens.plans.answers.questions import answer_questions
from fieldlens.plans.answers.replies import compose_answer_text
from fieldlens.plans.answers.scoped import answer_scoped_questions
from fieldlens.plans.answers.translation import translate_questions

__all__ = [
    "answer_evidence",
    "answer_questions",
    "answer_scoped_questions",
    "compose_answer_text",
    "declining_prescribers_with_notes",
    "explain_declines",
    "governed_answers",
    "pre_call_brief",
    "translate_questions",
]
