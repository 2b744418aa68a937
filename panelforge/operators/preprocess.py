"""Fitted preprocessing as MLlib pipeline stages.

Each estimator learns a few statistics from the rows it is fitted on (one
aggregation pass; only the statistics reach the driver) and its model
applies them as plain column expressions. Statistics live in ``Param``s, so
fitted stages save and load inside a ``PipelineModel`` and are refitted per
fold inside cross-validation.

* :class:`MedianImputer`  -- exact median of finite training values (found
  with bounded memory, see :mod:`panelforge.operators.quantiles`); NULL,
  NaN and +/-Infinity are replaced by it.
* :class:`PopulationScaler` -- (x - mean) / population std, std 0 -> 1.
* :class:`OrdinalCoder` -- NULL -> 'missing'; training values sorted by code
  point get 1..K; unseen values get 0.
* :class:`VocabularyCoder` -- the same codes from a table that is joined, for
  vocabularies of any size.
"""

from __future__ import annotations

from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols, HasOutputCols
from pyspark.ml.util import (DefaultParamsReadable, DefaultParamsReader, DefaultParamsWritable,
                             DefaultParamsWriter)
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelforge.functions.numeric import finite_or_null
from panelforge.operators.quantiles import exact_medians
from panelforge.session import stored

MISSING = "missing"
BROADCAST_VALUES = 100_000


def _outputs(stage) -> list:
    if stage.isDefined("outputCols") and stage.getOutputCols():
        return stage.getOutputCols()
    return stage.getInputCols()


class _Stats(Params):
    stats = Param(Params._dummy(), "stats", "fitted statistic per input column",
                  typeConverter=TypeConverters.toListFloat)
    scales = Param(Params._dummy(), "scales", "fitted scale per input column",
                   typeConverter=TypeConverters.toListFloat)


class MedianImputerModel(Model, HasInputCols, HasOutputCols, _Stats,
                         DefaultParamsReadable, DefaultParamsWritable):
    def _transform(self, df: DataFrame) -> DataFrame:
        fills = {}
        for c, o, m in zip(self.getInputCols(), _outputs(self), self.getOrDefault(self.stats)):
            fills[o] = F.coalesce(finite_or_null(c), F.lit(m) if m == m else F.lit(None).cast("double"))
        return df.withColumns(fills)


class MedianImputer(Estimator, HasInputCols, HasOutputCols, DefaultParamsReadable,
                    DefaultParamsWritable):
    """Replace missing and infinite values by the exact training median."""

    def __init__(self, inputCols=None, outputCols=None):
        super().__init__()
        if inputCols is not None:
            self._set(inputCols=list(inputCols))
        if outputCols is not None:
            self._set(outputCols=list(outputCols))

    def _fit(self, df: DataFrame) -> MedianImputerModel:
        cols = self.getInputCols()
        found = exact_medians(df, cols)
        medians = [found[c] for c in cols]
        model = MedianImputerModel()
        model._set(inputCols=cols, stats=medians)
        if self.isDefined("outputCols"):
            model._set(outputCols=self.getOutputCols())
        return model


class PopulationScalerModel(Model, HasInputCols, HasOutputCols, _Stats,
                            DefaultParamsReadable, DefaultParamsWritable):
    def _transform(self, df: DataFrame) -> DataFrame:
        means, stds = self.getOrDefault(self.stats), self.getOrDefault(self.scales)
        return df.withColumns({o: (F.col(c) - F.lit(m)) / F.lit(s)
                               for c, o, m, s in zip(self.getInputCols(), _outputs(self), means, stds)})


class PopulationScaler(Estimator, HasInputCols, HasOutputCols, DefaultParamsReadable,
                       DefaultParamsWritable):
    """Centre by the training mean and divide by the population standard
    deviation (divisor n); a constant column is divided by 1."""

    def __init__(self, inputCols=None, outputCols=None):
        super().__init__()
        if inputCols is not None:
            self._set(inputCols=list(inputCols))
        if outputCols is not None:
            self._set(outputCols=list(outputCols))

    def _fit(self, df: DataFrame) -> PopulationScalerModel:
        cols = self.getInputCols()
        aggs = []
        for c in cols:
            aggs += [F.avg(c).alias(f"m_{c}"), F.stddev_pop(c).alias(f"s_{c}")]
        row = df.agg(*aggs).first()
        means = [float(row[f"m_{c}"] or 0.0) for c in cols]
        stds = [float(row[f"s_{c}"]) if row[f"s_{c}"] else 1.0 for c in cols]
        model = PopulationScalerModel()
        model._set(inputCols=cols, stats=means, scales=stds)
        if self.isDefined("outputCols"):
            model._set(outputCols=self.getOutputCols())
        return model


class _Encoding(Params):
    encoding = Param(Params._dummy(), "encoding",
                     "'ordinal' (int codes), 'nominal' (double codes tagged as unordered "
                     "categories for tree learners) or 'onehot' (a vector of K indicators; "
                     "unseen values are all zero)", typeConverter=TypeConverters.toString)


class OrdinalCoderModel(Model, HasInputCols, HasOutputCols, _Encoding, DefaultParamsReadable,
                        DefaultParamsWritable):
    vocabularies = Param(Params._dummy(), "vocabularies",
                         "training values per input column, in code order",
                         typeConverter=TypeConverters.toList)

    def cardinalities(self) -> list:
        """Codes each column needs: its training values plus the unseen code."""
        return [len(v) + 1 for v in self.getOrDefault(self.vocabularies)]

    def _transform(self, df: DataFrame) -> DataFrame:
        out = {}
        for c, o, vocab in zip(self.getInputCols(), _outputs(self),
                               self.getOrDefault(self.vocabularies)):
            value = F.coalesce(F.col(c).cast("string"), F.lit(MISSING))
            if vocab:
                lookup = F.create_map(*[x for i, v in enumerate(vocab)
                                        for x in (F.lit(v), F.lit(i + 1))])
                code = F.coalesce(F.element_at(lookup, value), F.lit(0)).cast("int")
            else:
                code = F.lit(0).cast("int")
            enc = self.getOrDefault(self.encoding) if self.isDefined(self.encoding) else "ordinal"
            if enc == "nominal":
                meta = {"ml_attr": {"type": "nominal", "name": o,
                                    "vals": ["unseen"] + list(vocab)}}
                out[o] = code.cast("double").alias(o, metadata=meta)
            elif enc == "onehot":
                from pyspark.ml.functions import array_to_vector
                ind = F.array(*[F.when(code == i + 1, 1.0).otherwise(0.0) for i in range(len(vocab))])
                meta = {"ml_attr": {"num_attrs": len(vocab)}}
                out[o] = array_to_vector(ind).alias(o, metadata=meta)
            else:
                out[o] = code
        return df.withColumns(out)


def _distinct_values(df: DataFrame, cols) -> DataFrame:
    """``i, v``: the distinct values of every column by its index, in one pass."""
    return df.select(F.explode(F.array(*[
        F.struct(F.lit(i).alias("i"), F.coalesce(F.col(c).cast("string"), F.lit(MISSING)).alias("v"))
        for i, c in enumerate(cols)])).alias("p")).select("p.*").distinct()


class OrdinalCoder(Estimator, HasInputCols, HasOutputCols, _Encoding, DefaultParamsReadable,
                   DefaultParamsWritable):
    """Integer codes for categories: training values in code-point order get
    1..K, NULL is the value 'missing', unseen values get 0."""

    def __init__(self, inputCols=None, outputCols=None, encoding="ordinal"):
        super().__init__()
        self._set(encoding=encoding)
        if inputCols is not None:
            self._set(inputCols=list(inputCols))
        if outputCols is not None:
            self._set(outputCols=list(outputCols))

    def _fit(self, df: DataFrame) -> OrdinalCoderModel:
        cols = self.getInputCols()
        vocab = [[] for _ in cols]
        for r in _distinct_values(df, cols).collect():
            vocab[r["i"]].append(r["v"])
        vocab = [sorted(v) for v in vocab]
        model = OrdinalCoderModel()
        model._set(inputCols=cols, vocabularies=vocab, encoding=self.getOrDefault(self.encoding))
        if self.isDefined("outputCols"):
            model._set(outputCols=self.getOutputCols())
        return model


class _VocabularyWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        self.instance.vocabulary.write.parquet(f"{path}/vocabulary")


class _VocabularyReader(DefaultParamsReader):
    def load(self, path: str) -> VocabularyCoderModel:
        model = super().load(path)
        model.vocabulary = SparkSession.active().read.parquet(f"{path}/vocabulary")
        return model


class VocabularyCoderModel(Model, HasInputCols, HasOutputCols, DefaultParamsReadable,
                           DefaultParamsWritable):
    """``vocabulary`` is a table of ``i`` (column index), ``v`` (value) and ``code``,
    written with the model."""
    vocabulary: DataFrame

    def write(self) -> DefaultParamsWriter:
        return _VocabularyWriter(self)

    @classmethod
    def read(cls) -> DefaultParamsReader:
        return _VocabularyReader(cls)

    def _transform(self, df: DataFrame) -> DataFrame:
        small = self.vocabulary.count() <= BROADCAST_VALUES
        for i, (c, out) in enumerate(zip(self.getInputCols(), _outputs(self))):
            codes = self.vocabulary.where(F.col("i") == i).select(
                F.col("v").alias("_value"), F.col("code").alias("_code"))
            value = F.coalesce(F.col(c).cast("string"), F.lit(MISSING))
            df = df.join(F.broadcast(codes) if small else codes, value == F.col("_value"), "left") \
                .withColumn(out, F.coalesce("_code", F.lit(0)).cast("int")).drop("_value", "_code")
        return df


class VocabularyCoder(Estimator, HasInputCols, HasOutputCols, DefaultParamsReadable,
                      DefaultParamsWritable):
    """Codes as :class:`OrdinalCoder` gives them, for columns with up to millions of
    values: the vocabulary is numbered in parallel and never leaves the executors."""

    def __init__(self, inputCols=None, outputCols=None):
        super().__init__()
        if inputCols is not None:
            self._set(inputCols=list(inputCols))
        if outputCols is not None:
            self._set(outputCols=list(outputCols))

    def _fit(self, df: DataFrame) -> VocabularyCoderModel:
        values = stored(_distinct_values(df, self.getInputCols()).repartitionByRange("i", "v")
                        .withColumn("part", F.spark_partition_id()), "vocabulary")
        sizes = values.groupBy("i", "part").count()  # a row per partition, about
        earlier = Window.partitionBy("i").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
        offsets = sizes.select("i", "part", F.coalesce(F.sum("count").over(earlier), F.lit(0))
                               .alias("offset"))
        within = Window.partitionBy("i", "part").orderBy("v")
        code = (F.col("offset") + F.row_number().over(within)).cast("int")
        model = VocabularyCoderModel()
        model.vocabulary = stored(values.join(F.broadcast(offsets), ["i", "part"]).select(
            "i", "v", code.alias("code")), "vocabulary")
        model._set(inputCols=self.getInputCols())
        if self.isDefined("outputCols"):
            model._set(outputCols=self.getOutputCols())
        return model
