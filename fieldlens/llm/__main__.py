"""The command line of the corpus jobs: ``python -m fieldlens.llm --help``."""

import sys

from fieldlens.cli import main
from fieldlens.llm import jobs

COMMANDS = (
    jobs.document_languages,
    jobs.toxicity_scores,
    jobs.fluency_scores,
    jobs.license_report,
    jobs.simhash_groups,
    jobs.spot_signature_groups,
    jobs.nearest_embeddings,
    jobs.source_mix,
    jobs.chat_examples,
    jobs.tokenized_documents,
)

if __name__ == "__main__":
    sys.exit(main(offered={job.__name__: job for job in COMMANDS}))
