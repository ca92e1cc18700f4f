"""The raw and business vault layers, upstream of the fact tables.

The raw vault stores each source unchanged, adding a hash key and load timestamp. The business vault
gives every entity stable column names and types, and drops secret fields.
"""
