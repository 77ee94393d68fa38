"""Command-line entry point for the corpus jobs."""

from trastienda.cli import main
from trastienda.llm.chat import formatted_conversations
from trastienda.llm.jaccard import near_duplicate_components
from trastienda.llm.licences import licence_scan
from trastienda.llm.likelihood import language_model_scores
from trastienda.llm.mixing import source_mix
from trastienda.llm.permutations import nearest_embeddings
from trastienda.llm.pieces import piece_ids
from trastienda.llm.quality import quality_verdicts
from trastienda.llm.toxicity import toxicity_scores
from trastienda.llm.warc import archived_pages

CORPUS_JOBS = {
    job.__name__: job
    for job in (
        toxicity_scores,
        quality_verdicts,
        licence_scan,
        language_model_scores,
        near_duplicate_components,
        source_mix,
        piece_ids,
        nearest_embeddings,
        archived_pages,
        formatted_conversations,
    )
}

if __name__ == "__main__":
    main(jobs=CORPUS_JOBS, program="trastienda.llm")
