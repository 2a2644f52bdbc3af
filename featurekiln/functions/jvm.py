"""Java UDFs for JVM functionality that has no built-in Spark SQL equivalent."""

from __future__ import annotations

import io
import threading
from collections.abc import Callable, Mapping
from functools import partial
from importlib import resources
from zipfile import ZipFile

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import call_function

from featurekiln.sources import files

# Concurrent jobs may try to register the same UDF at the same time.
_REGISTRATION_LOCK = threading.Lock()


def _build_jar(classes: Mapping[str, bytes]) -> bytes:
    buffer = io.BytesIO()
    with ZipFile(buffer, "w") as jar:
        for name, bytecode in classes.items():
            jar.writestr(f"{name.replace('.', '/')}.class", bytecode)
    return buffer.getvalue()


def register_java_udf(
    spark: SparkSession, class_name: str, return_type: str
) -> Callable[..., Column]:
    """Register the UDF in this package's ``<class_name>.java`` once per session and return a function that calls it.

    Spark's bundled Janino compiles it and the JAR is written to the shared directory, so no JDK or build step is needed.
    """
    udf_name = f"featurekiln_{class_name}"
    with _REGISTRATION_LOCK:
        if not spark.catalog.functionExists(udf_name):
            compiler = spark._jvm.org.codehaus.janino.SimpleCompiler()
            compiler.cook(
                resources.files(__package__).joinpath(f"{class_name}.java").read_text()
            )
            jar_path = files.qualify_path(
                spark, f"{files.new_scratch_path(spark, class_name)}.jar"
            )
            files.write_bytes(spark, jar_path, _build_jar(compiler.getBytecodes()))
            spark.sql(f'ADD JAR "{jar_path}"')
            java_udf = (
                compiler.getClassLoader()
                .loadClass(f"featurekiln.{class_name}")
                .newInstance()
            )
            data_type = spark._jvm.org.apache.spark.sql.types.DataType.fromDDL(
                return_type
            )
            spark._jsparkSession.udf().register(udf_name, java_udf, data_type)
    return partial(call_function, udf_name)
