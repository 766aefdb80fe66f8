"""Inheritance in trio files: proband first, then the two parents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from genesieve.functions import columns as C
from genesieve.model import KEY
from genesieve.operators import variants as VR
from genesieve.operators import vcf as V

# Chromosomes of which everybody has two copies.
AUTOSOMES = [str(n) for n in range(1, 23)]


def trio_files(vcf: V.VcfInput) -> DataFrame:
    return vcf.status.where((F.col("status") == "valid") & (F.col("n_samples") == 3))


def trio_calls(vcf: V.VcfInput, aaf: float = 0.2) -> DataFrame:
    """Every record of the trio files with the proband's re-called genotype and
    the parents' genotypes as called (``parent1``, ``parent2``)."""
    fmt = F.split(F.get(F.col("fields"), 8), ":")
    parent = lambda n: C.decode_sample(F.get(F.col("fields"), V.FIXED_FIELDS + n), fmt)["calls"]
    calls = VR.variant_calls(V.VcfInput(vcf.lines, trio_files(vcf)), aaf, extra={"parent1": parent(1), "parent2": parent(2)})
    return calls.select("file_name", "line_no", *KEY, F.col("adjusted_calls").alias("proband"), "parent1", "parent2")


def _is(calls: str, *alleles: int) -> Column:
    return F.coalesce(F.col(calls) == F.array(*map(F.lit, alleles)), F.lit(False))


def _carries(calls: str) -> Column:
    return F.coalesce(F.array_contains(calls, 1), F.lit(False))


def _lacks(calls: str) -> Column:
    """One or more 0s and nothing else."""
    return F.coalesce((F.size(calls) > 0) & F.forall(calls, lambda a: F.coalesce(a == 0, F.lit(False))), F.lit(False))


def recessive_candidates(vcf: V.VcfInput, report: DataFrame, aaf: float = 0.2) -> DataFrame:
    """Genes of which the proband has no intact copy, by the reported variants:
    one inherited from both parents, or one from each.

    ``report`` holds the rows of the genome-wide filter.  A file may write one
    variant in several records; the genotypes must fit in each of them."""
    calls = trio_calls(vcf, aaf).where(F.col("alternate").isNotNull())
    fits = {
        "homozygous": _is("proband", 1, 1) & _carries("parent1") & _carries("parent2"),
        "parent1": _is("proband", 0, 1) & _carries("parent1") & _lacks("parent2"),
        "parent2": _is("proband", 0, 1) & _lacks("parent1") & _carries("parent2"),
    }
    calls = calls.select("file_name", *KEY, *(test.alias(f"_{name}") for name, test in fits.items()))
    inherited = calls.groupBy("file_name", *KEY).agg(*(F.min(f"_{name}").alias(f"_{name}") for name in fits))
    inherited = inherited.where(F.col("_homozygous") | F.col("_parent1") | F.col("_parent2"))
    reported = report.where(F.col("symbol").isNotNull()).select("file_name", *KEY, "symbol").distinct()
    variants = reported.join(inherited, ["file_name", *KEY])
    listed = lambda name: F.sort_array(F.collect_set(F.when(F.col(f"_{name}"), C.variant_text()))).alias(f"{name}_variants")
    genes = variants.groupBy("file_name", "symbol").agg(*map(listed, fits))
    some = lambda name: F.size(f"{name}_variants") > 0
    return genes.where(some("homozygous") | (some("parent1") & some("parent2")))


def mendelian_errors(vcf: V.VcfInput, aaf: float = 0.2) -> DataFrame:
    """Per trio file, how many of the proband's genotypes the parents can't
    have passed on, together and each alone.

    Records with one alternate allele on chromosomes 1 to 22 are checked, if
    all three genotypes are complete."""
    people = ("proband", "parent1", "parent2")
    complete = [F.coalesce((F.size(p) == 2) & F.forall(p, lambda a: F.coalesce(a.isin(0, 1), F.lit(False))), F.lit(False)) for p in people]
    calls = trio_calls(vcf, aaf).where(F.col("alternate").isNotNull() & F.col("chromosome").isin(AUTOSOMES))
    calls = calls.where(complete[0] & complete[1] & complete[2])
    first, second = F.get("proband", F.lit(0)), F.get("proband", F.lit(1))
    from_each = lambda a, b: F.array_contains("parent1", a) & F.array_contains("parent2", b)
    wrong = {
        "n_errors": ~(from_each(first, second) | from_each(second, first)),
        "n_parent1_errors": ~F.arrays_overlap("proband", "parent1"),
        "n_parent2_errors": ~F.arrays_overlap("proband", "parent2"),
    }
    counts = calls.groupBy("file_name").agg(F.count("*").alias("n_checked"), *(F.count_if(test).alias(name) for name, test in wrong.items()))
    number = lambda name: F.coalesce(name, F.lit(0)).cast("long").alias(name)
    found = trio_files(vcf).select("file_name").join(counts, "file_name", "left").select("file_name", *map(number, ("n_checked", *wrong)))
    return found.withColumn("error_rate", F.when(F.col("n_checked") > 0, F.col("n_errors") / F.col("n_checked")))
