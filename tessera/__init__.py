"""tessera: batch and streaming analytics on Spark for text corpora, retail
sales exports, TPC-H style order files and a video-viewing star schema.

Every job is a composition of Spark DataFrame operations. Jobs take typed
DataFrames and return DataFrames; readers for raw delimited lines and writers
for tab-separated result folders sit at the edges (``tessera.sources``).
"""

__version__ = "0.1.0"
