"""Unsupervised phenotyping jobs: features, scaling, projection, clusterings, purity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ehrflow.operators import clinical_features as cf
from ehrflow.operators import clustering as cl
from ehrflow.operators import matrix as mx
from ehrflow.plans import phenotype_jobs as pj
from ehrflow.plans.common import write_parquet
from ehrflow.session import ensure_checkpoint_dir, new_run_dir
from ehrflow.streaming import kmeans as skm
from ehrflow.streaming.commits import CommitLog


def features(spark: SparkSession, data_dir: str) -> DataFrame:
    return cf.all_features(
        cf.diagnosis_features(pj.diagnoses(spark, data_dir)),
        cf.medication_features(pj.medications(spark, data_dir)),
        cf.lab_features(pj.labs(spark, data_dir)),
    )


def filtered(spark: SparkSession, data_dir: str) -> DataFrame:
    return cf.filtered_features(features(spark, data_dir), pj.code_filters(spark, data_dir))


def diagnosis_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return cf.diagnosis_features(pj.diagnoses(spark, data_dir))


def medication_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return cf.medication_features(pj.medications(spark, data_dir))


def lab_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return cf.lab_features(pj.labs(spark, data_dir))


def all_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return features(spark, data_dir)


def filtered_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return filtered(spark, data_dir)


def sparse_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return cf.sparse_feature_vectors(features(spark, data_dir))


def _vectors(feats: DataFrame) -> tuple[DataFrame, int]:
    """Sparse vectors, checkpointed: the statistics, fits and transforms after it
    each take a pass, and none of them should re-parse the raw extracts."""
    ensure_checkpoint_dir(feats.sparkSession)
    vocab = cf.feature_vocabulary(feats)
    size = vocab.count()
    return cf.sparse_vectors(feats, vocab, size).checkpoint(), size


def standardized(spark: SparkSession, data_dir: str) -> tuple[DataFrame, int]:
    """Dense z-scores, checkpointed because matrix products read them more than once."""
    vectors, size = _vectors(filtered(spark, data_dir))
    return mx.standardize(vectors, size).checkpoint(), size


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return standardized(spark, data_dir)[0]


def projection(spark: SparkSession, data_dir: str, feats: DataFrame | None = None) -> DataFrame:
    # Dense rows are far larger than the sparse ones, so each pass makes them anew instead of reading them from disk.
    vectors, size = _vectors(feats if feats is not None else filtered(spark, data_dir))
    return cl.pca_projection(mx.standardize(vectors, size), 10)


def pca_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    return projection(spark, data_dir)


def kmeans_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return cl.kmeans_clusters(projection(spark, data_dir))


def gaussian_mixture_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return cl.gaussian_mixture_clusters(projection(spark, data_dir))


def streaming_clusters(spark: SparkSession, points: DataFrame, out_dir: str) -> DataFrame:
    """Write the projection as a table, stream it through streaming k-means, assign everyone.

    A run that finds the finished points of an earlier one in ``out_dir`` goes
    on with them; an unfinished attempt has a folder of its own and is never read.
    """
    log = CommitLog(spark, f"{out_dir}/projection")
    if log.latest() is None:
        location = log.attempt_dir("points", 0)
        points.write.parquet(location)
        log.commit(0, location)
    source = log.latest()["location"]
    table = spark.read.schema(points.schema).parquet(source)
    init = skm.initial_centres(table)
    centres, _ = skm.run_streaming_kmeans(spark, source, table.schema, f"{out_dir}/state", init)
    return skm.assign(table, centres)


def streaming_kmeans(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    out_dir = out_dir or new_run_dir(spark, "streaming_kmeans")
    return streaming_clusters(spark, projection(spark, data_dir), out_dir)


def _test_matrix(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    dense, size = standardized(spark, data_dir)
    return mx.multiply(dense, mx.example_projection(size, 3)), dense


def matrix_multiply(spark: SparkSession, data_dir: str) -> DataFrame:
    return _test_matrix(spark, data_dir)[0]


def matrix_cross_product(spark: SparkSession, data_dir: str) -> DataFrame:
    w, v = _test_matrix(spark, data_dir)
    return mx.cross_product(w, v, w_col="row", v_col="values")


def matrix_elementwise(spark: SparkSession, data_dir: str) -> DataFrame:
    x = _test_matrix(spark, data_dir)[0]
    y = x.select("member_id", F.transform("row", lambda e: e * e).alias("row"))
    return mx.elementwise(x, y)


def nmf_run(spark: SparkSession, data_dir: str, feats: DataFrame | None = None, max_iter: int = 100):
    vectors, size = _vectors(feats if feats is not None else features(spark, data_dir))
    w, h, losses = cl.nmf(vectors, size, k=3, max_iter=max_iter, tol=1e-4)
    return vectors, w, h, losses


def nmf_factors(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """NMF of all features; writes H and the loss per iteration beside W."""
    out_dir = out_dir or new_run_dir(spark, "nmf_factors")
    _, w, h, losses = nmf_run(spark, data_dir)
    cl.h_table(spark, h).write.parquet(f"{out_dir}/h")
    spark.createDataFrame([(i + 1, float(x)) for i, x in enumerate(losses)], "iteration INT, loss DOUBLE").write.parquet(
        f"{out_dir}/loss"
    )
    return write_parquet(w, f"{out_dir}/w")


def nmf_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    vectors, w, h, _ = nmf_run(spark, data_dir)
    return cl.nmf_loss(vectors, w, h)


def nmf_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    return cl.nmf_assign(nmf_run(spark, data_dir)[1])


def cluster_contingency(spark: SparkSession, data_dir: str) -> DataFrame:
    return cl.cluster_contingency(kmeans_clusters(spark, data_dir), pj.build_labels(spark, data_dir))


def cluster_purity(spark: SparkSession, data_dir: str) -> DataFrame:
    return cl.cluster_purity(cluster_contingency(spark, data_dir))


def clustering_comparison(spark: SparkSession, data_dir: str, out_dir: str | None = None, nmf_iterations: int = 100) -> DataFrame:
    """Purity of four clusterings on all and on filtered features: eight rows."""
    out_dir = out_dir or new_run_dir(spark, "clustering_comparison")
    labels = write_parquet(pj.build_labels(spark, data_dir), f"{out_dir}/phenotype_labels")
    all_feats = write_parquet(features(spark, data_dir), f"{out_dir}/features")
    feature_sets = {
        "all": all_feats,
        "filtered": cf.filtered_features(all_feats, pj.code_filters(spark, data_dir)),
    }
    results = []
    for name, feats in feature_sets.items():
        points = write_parquet(projection(spark, data_dir, feats), f"{out_dir}/{name}/pcs")
        _, w, _, _ = nmf_run(spark, data_dir, feats, nmf_iterations)
        assignments = {
            "kmeans": cl.kmeans_clusters(points),
            "gaussian_mixture": cl.gaussian_mixture_clusters(points).select("member_id", "cluster"),
            "streaming_kmeans": streaming_clusters(spark, points, f"{out_dir}/{name}/streaming"),
            "nmf": cl.nmf_assign(w),
        }
        for method, assigned in assignments.items():
            written = write_parquet(assigned, f"{out_dir}/{name}/{method}")
            purity = cl.cluster_purity(cl.cluster_contingency(written, labels)).first()
            results.append((method, name, int(purity["joined"]), purity["purity"]))
    return spark.createDataFrame(results, "method STRING, feature_set STRING, joined BIGINT, purity DOUBLE")


