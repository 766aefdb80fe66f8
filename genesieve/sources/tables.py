"""Readers for the cohort's tables.

Every reader takes its location as an argument.  Annotation readers check the
columns the jobs need on the schema alone, so a wrong table fails on the driver
before a single VCF record is read.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from genesieve.model import KEY, require_columns


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def _with_string_chromosome(df: DataFrame) -> DataFrame:
    """A table partitioned by chromosome can have its partition column inferred
    as a number, which would then never equal the VCF's text chromosome."""
    if "chromosome" in df.columns and dict(df.dtypes)["chromosome"] != "string":
        df = df.withColumn("chromosome", F.col("chromosome").cast("string"))
    return df


def read_annotation(spark: SparkSession, path: str, table: str, fmt: str = "parquet") -> DataFrame:
    """Scan one annotation table (consequences, dbnsfp, clinvar or hgmd) in any
    format Spark can read and check its required columns."""
    df = spark.read.format(fmt).load(path)
    return require_columns(_with_string_chromosome(df), table)


def read_consequences(spark, path, fmt="parquet"):
    return read_annotation(spark, path, "consequences", fmt)


def read_dbnsfp(spark, path, fmt="parquet"):
    return read_annotation(spark, path, "dbnsfp", fmt)


def read_clinvar(spark, path, fmt="parquet"):
    return read_annotation(spark, path, "clinvar", fmt)


def read_hgmd(spark, path, fmt="parquet"):
    return read_annotation(spark, path, "hgmd", fmt)


@dataclass
class Annotations:
    """The four annotation tables; ``clinvar`` and ``hgmd`` may be absent when
    the corresponding catalogue is not a chosen known source."""

    consequences: DataFrame
    dbnsfp: DataFrame
    clinvar: DataFrame | None = None
    hgmd: DataFrame | None = None


@dataclass
class CohortTables:
    """All inputs of a cohort run: VCF text lines, the upload manifest, the
    annotation tables and the gene-panel text lines."""

    vcf_lines: DataFrame
    vcf_files: DataFrame
    annotations: Annotations
    gene_panels: DataFrame | None = None

    @property
    def consequences(self):
        return self.annotations.consequences

    @property
    def dbnsfp(self):
        return self.annotations.dbnsfp

    @property
    def clinvar(self):
        return self.annotations.clinvar

    @property
    def hgmd(self):
        return self.annotations.hgmd


def _exists(spark: SparkSession, location: str) -> bool:
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path)


def load_annotations(spark: SparkSession, base_dir: str, needed=(), fmt: str = "parquet") -> Annotations:
    """The annotation tables of a folder.  ClinVar and HGMD may be missing,
    unless named in ``needed`` ('clinvar', 'hgmd')."""
    found = {}
    for name in ("consequences", "dbnsfp", "clinvar", "hgmd"):
        location = table_path(base_dir, name)
        if _exists(spark, location):
            found[name] = read_annotation(spark, location, name, fmt)
        elif name in ("consequences", "dbnsfp", *needed):
            raise ValueError(f"the annotation table {location} is missing")
    return Annotations(**found)


def load_cohort(spark: SparkSession, base_dir: str, fmt: str = "parquet") -> CohortTables:
    """Open every table of a cohort folder holding ``<name>.parquet`` tables."""

    def read(name):
        return spark.read.format(fmt).load(table_path(base_dir, name))

    annotations = load_annotations(spark, base_dir, fmt=fmt)
    vcf_lines = require_columns(read("vcf_lines"), "vcf_lines", ["file_name", "line_no", "value"])
    vcf_files = require_columns(read("vcf_files"), "vcf_files", ["file_name", "biospecimen_id"])
    gene_panels = read("gene_panels")
    return CohortTables(vcf_lines, vcf_files, annotations, gene_panels)


__all__ = [
    "KEY",
    "Annotations",
    "CohortTables",
    "load_annotations",
    "load_cohort",
    "read_annotation",
    "read_consequences",
    "read_dbnsfp",
    "read_clinvar",
    "read_hgmd",
    "table_path",
]
