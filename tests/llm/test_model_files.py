"""Randomly initialized models produce identical predictions after a save/load round trip."""

import numpy as np
import pyarrow as pa
import pytest

from snapmart.llm.language_id import ByteNetwork, LanguageModel
from snapmart.llm.model_files import load_model, save_model
from snapmart.llm.quality import QualityModel
from snapmart.llm.subsequence_kernel import Landmarks
from snapmart.llm.toxicity import ToxicityModel, WordClassifier, normalize_words

TEXTS = pa.array(["banana bandana", "", "ба ке ли"])
RNG = np.random.default_rng(0)
QUALITY_MODEL = QualityModel(
    RNG.random(4), RNG.random(4), RNG.normal(size=9), np.float32(0.8)
)


def save_and_reload(spark, model, model_dir):
    save_model(spark, model, str(model_dir / "model.json"))
    return load_model(spark, type(model), str(model_dir / "model.json"))


def test_language_model_round_trip(spark, tmp_path):
    model = LanguageModel(("aa", "bb"), ByteNetwork.untrained(2, RNG))
    assert save_and_reload(spark, model, tmp_path).identify(TEXTS) == model.identify(
        TEXTS
    )


def test_quality_model_round_trip(spark, tmp_path):
    features = RNG.normal(size=(20, 4))
    assert (
        save_and_reload(spark, QUALITY_MODEL, tmp_path).scores(features)
        == QUALITY_MODEL.scores(features)
    ).all()


@pytest.mark.parametrize(
    "table",
    [
        Landmarks(pa.array(["banana"])).fold(np.array([2.0])),
        (np.zeros(0, int), np.zeros(0)),
    ],
    ids=["trained", "silent"],
)
def test_toxicity_model_round_trip(spark, tmp_path, table):
    def compute_scores(model):
        return model.scores(words, model.machine.margins(words.distinct)).tolist()

    original = ToxicityModel(WordClassifier(*table, -1.0), RNG.random(3))
    words = normalize_words(TEXTS)
    assert compute_scores(save_and_reload(spark, original, tmp_path)) == compute_scores(
        original
    )


def test_rejects_missing_file_existing_path_and_wrong_model_type(spark, tmp_path):
    path = str(tmp_path / "model.json")
    with pytest.raises(FileNotFoundError):
        load_model(spark, QualityModel, path)
    save_model(spark, QUALITY_MODEL, path)
    with pytest.raises(FileExistsError):
        save_model(spark, QUALITY_MODEL, path)
    with pytest.raises(ValueError, match="holds a QualityModel"):
        load_model(spark, LanguageModel, path)
