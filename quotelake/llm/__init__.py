"""Training-data operators over text: packing, deduplication, language and quality models,
main-text extraction, secret scanning, benchmark decontamination and sharding.

Every operator takes and returns DataFrames and names the columns it reads. `queries` holds
one job per operator over a folder of tables.
"""
