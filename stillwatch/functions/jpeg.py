"""Column functions that encode and decode JPEG in the JVM, using its built-in codec.

``Jpeg.java`` is compiled on first use by Janino, the compiler that ships with Spark, and
distributed to the executors as a jar. No build step or JDK is needed.
"""

from __future__ import annotations

import io
import zipfile
from functools import cache
from importlib import resources

from py4j.java_gateway import JavaObject
from pyspark import SparkContext
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from stillwatch.runtime import scratch_path
from stillwatch.sources.filesystem import Location

QUALITY = 95


def has_jpeg_markers(payload: str) -> Column:
    """Check that the payload starts with the JPEG SOI marker and ends with the EOI marker."""
    return F.expr(
        f"substr({payload}, 1, 2) = X'FFD8' AND substr({payload}, -2) = X'FFD9'"
    )


def decode_jpeg(spark: SparkSession, payload: str) -> Column:
    """Decode a JPEG to a struct of ``width``, ``height`` and colour ``pixels``; null if invalid."""
    udf_name = _register_java_udf(
        spark, "Decode", "struct<width: int, height: int, pixels: binary>"
    )
    return F.call_function(udf_name, F.when(has_jpeg_markers(payload), F.col(payload)))


def encode_jpeg(
    spark: SparkSession,
    pixels: str,
    width: str,
    height: str,
    quality: int | Column = QUALITY,
) -> Column:
    """Encode a colour image as a baseline JPEG."""
    if isinstance(quality, int) and not 1 <= quality <= 100:
        raise ValueError(f"quality must be from 1 to 100, not {quality}")
    udf_name = _register_java_udf(spark, "Encode", "binary")
    return F.call_function(udf_name, pixels, width, height, F.lit(quality))


def _register_java_udf(
    spark: SparkSession, class_name: str, return_type_ddl: str
) -> str:
    udf_name = f"stillwatch_jpeg_{class_name.lower()}"
    udf_class = _get_class_loader(spark.sparkContext).loadClass(
        f"stillwatch.Jpeg${class_name}"
    )
    return_type = spark._jvm.org.apache.spark.sql.types.DataType.fromDDL(
        return_type_ddl
    )
    spark._jsparkSession.udf().register(udf_name, udf_class.newInstance(), return_type)
    return udf_name


@cache
def _get_class_loader(context: SparkContext) -> JavaObject:
    """Compile and distribute the classes once per application and return their class loader."""
    compiler = context._jvm.org.codehaus.janino.SimpleCompiler()
    compiler.cook(resources.files(__package__).joinpath("Jpeg.java").read_text())
    jar_buffer = io.BytesIO()
    with zipfile.ZipFile(jar_buffer, "w") as jar:
        for class_name, bytecode in compiler.getBytecodes().items():
            jar.writestr(f"{class_name.replace('.', '/')}.class", bytes(bytecode))
    scratch_dir = Location(context, scratch_path(SparkSession.active()))
    context._jsc.addJar(
        str(scratch_dir.add_file("stillwatch-jpeg.jar", jar_buffer.getvalue()))
    )
    return compiler.getClassLoader()
