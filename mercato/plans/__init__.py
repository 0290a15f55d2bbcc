"""Jobs over a folder of landed Parquet tables.

Each public function takes a session and the folder holding the tables and returns a
DataFrame.  Whole jobs also write their outputs into a fresh run folder under the shared
checkpoint folder and return what they read back.
"""
