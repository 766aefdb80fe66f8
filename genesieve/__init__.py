"""genesieve: germline variant prioritisation as Spark DataFrame jobs.

The package turns uploaded VCF text into typed variant calls, re-calls the
first sample's genotype from its read depths, joins the calls to transcript
consequences, damage predictions and catalogues of known disease variants, and
keeps the calls that are rare and predicted damaging or already known to be
pathogenic.  Everything is expressed with Spark's own DataFrame functions so
that Catalyst can push filters into the scans and share one hash partitioning
of the variant key across all annotation joins.

Layout:

- ``functions``: ``Column -> Column`` building blocks (contig names, depths,
  genotype re-calling, vote ratios, sort keys).
- ``sources``: readers for the annotation tables, gene panels and raw VCF text.
- ``operators``: ``DataFrame -> DataFrame`` steps (VCF parsing and validation,
  annotation filters, the prioritisation joins, cohort summaries, QC).
- ``plans``: end-to-end jobs and the named queries built from the operators.
- ``streaming``: Structured Streaming jobs over the upload manifest.
"""

from genesieve.model import KEY, FilterParams

__all__ = ["KEY", "FilterParams"]
