import os

from genesieve.operators import classifier as CL
from genesieve.sources.tables import load_cohort


def test_held_out_auc(spark, data_root):
    t = load_cohort(spark, os.path.join(data_root, "sf0.01"))
    scores = CL.pathogenicity_scores(t.clinvar, t.dbnsfp, t.consequences)
    assert scores.count() == t.dbnsfp.select("chromosome", "start", "reference", "alternate").distinct().count()
    lo, hi = scores.agg({"score": "min"}).first()[0], scores.agg({"score": "max"}).first()[0]
    assert 0.0 <= lo <= hi <= 1.0
    assert CL.held_out_auc(scores, t.clinvar) >= 0.70
