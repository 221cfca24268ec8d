"""Physical plans: per-row operators stay in the JVM without a shuffle, and
scans read only the columns and rows they need."""

import re

import pytest

from countwise.plans import matrices, stats, text, vectors


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


ROW_LOCAL = [
    (vectors, name) for name in
    ["vector_zeros", "vector_element", "vector_set_element", "vector_fill_slice", "vector_assign_slice",
     "vector_shift", "vector_scale", "vector_power", "vector_norm", "vector_total", "vector_add_subtract",
     "vector_multiply", "vector_less_than", "vector_dot", "vector_max_argmax", "vector_ceil_floor",
     "vector_sort", "vector_to_sparse"]
] + [(text, "split_fields"), (stats, "gaussian_random_column"), (stats, "uniform_random_vector")]


@pytest.mark.parametrize("module, name", ROW_LOCAL)
def test_row_local_queries_do_not_shuffle(spark, sf_small, module, name):
    physical = plan(getattr(module, name)(spark, sf_small))
    assert "Exchange" not in physical, physical
    assert "PythonUDF" not in physical and "BatchEvalPython" not in physical and "ArrowEvalPython" not in physical


@pytest.mark.parametrize(
    "module, name",
    [(text, "word_count"), (text, "ranked_word_count"), (matrices, "matrix_transpose"), (stats, "series_histogram"),
     (stats, "poisson_pmf"), (vectors, "vector_norm_histogram")],
)
def test_no_python_in_plans(spark, sf_small, module, name):
    physical = plan(getattr(module, name)(spark, sf_small))
    assert "Python" not in physical, physical


def test_scans_prune_columns_and_push_filters(spark, sf_small):
    physical = plan(vectors.vector_add_subtract(spark, sf_small))
    assert "ReadSchema: struct<vec_id:bigint,v:array<double>,w:array<double>>" in physical
    assert "IsNotNull(v)" in physical and "IsNotNull(w)" in physical
    physical = plan(text.word_count(spark, sf_small))
    assert "ReadSchema: struct<line:string>" in physical


def test_word_count_aggregates_partially(spark, sf_small):
    physical = plan(text.word_count(spark, sf_small))
    assert "partial_count" in physical


def test_pairs_of_words_are_shuffled_for_counting_once(spark, sf_small):
    physical = plan(text.word_pair_association(spark, sf_small))
    assert len(re.findall(r"Exchange hashpartitioning\(first#\d+, second#\d+", physical)) == 1, physical


def exchange_inputs(df) -> list[str]:
    """The input column lists of every exchange in the formatted plan."""
    jvm = df.sparkSession.sparkContext._jvm
    mode = jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    text_plan = df._jdf.queryExecution().explainString(mode)
    inputs, in_exchange = [], False
    for line in text_plan.splitlines():
        if line.startswith("(") and ") " in line:
            in_exchange = line.split(") ", 1)[1].strip().startswith("Exchange")
        elif in_exchange and line.startswith("Input"):
            inputs.append(line)
            in_exchange = False
    return inputs


@pytest.mark.parametrize(
    "name", ["matrix_shape", "matrix_zeros", "matrix_column", "matrix_row_means", "heatmap_tiles", "random_matrix_heatmap"]
)
def test_light_matrix_queries_shuffle_no_arrays(spark, sf_small, name):
    inputs = exchange_inputs(getattr(matrices, name)(spark, sf_small))
    assert inputs, "expected at least one exchange"
    assert not any(re.search(r"(?<!\w)vals#", line) for line in inputs), inputs


def test_checkpoint_root_is_read_from_the_session(spark):
    from countwise.session import checkpoint_root, run_folder

    root = checkpoint_root(spark)
    assert root == spark.sparkContext.getCheckpointDir()
    assert run_folder(spark, "job").startswith(root.rstrip("/") + "/countwise/job-")


def test_whole_row_queries_do_shuffle_arrays(spark, sf_small):
    # Control for the check above: dropping copies of whole rows moves the
    # arrays (the static plan lists that exchange per branch; adaptive
    # execution reuses it at run time).
    inputs = exchange_inputs(matrices.matrix_set_row(spark, sf_small))
    assert any(re.search(r"(?<!\w)vals#", line) for line in inputs), inputs
