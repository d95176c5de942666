"""Read and write web pages as ZIP-packaged WARC archives with a WACZ-style layout.

A package contains WARC files and CDXJ indexes of each record's byte range. The WARC files are stored without ZIP
compression, so their byte ranges map directly to byte ranges in the package. ``writing`` creates packages and
``reading`` reads records without extracting them. Executors access files through ``pyarrow.fs``, which supports local,
HDFS and object-store paths.
"""
