import pytest

from courtledger.operators.lineage import overlapped_checkpoints
from tests.comparing import collect_sorted


def test_overlapped_checkpoints_chain_and_checkpoint_every_step(spark):
    steps = [spark.range(3)]
    with overlapped_checkpoints(spark) as checkpoint:
        for _ in range(3):
            steps.append(checkpoint(steps[-1].selectExpr("2 * id AS id")))
    assert all(
        step._jdf.queryExecution().analyzed().rdd().isCheckpointed()
        for step in steps[1:]
    )
    assert collect_sorted(steps[-1]) == [(0,), (8,), (16,)]


def test_overlapped_checkpoints_propagate_last_step_failure(spark):
    with pytest.raises(Exception, match="on purpose"), overlapped_checkpoints(
        spark
    ) as checkpoint:
        checkpoint(
            spark.range(1).selectExpr("int(raise_error('on purpose')) AS failing")
        )
