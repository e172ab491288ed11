"""Retail analytics on social-media posts, written as Spark DataFrame jobs.

Posts are labelled by retailer, product category, language and offer wording
with ordered keyword rules, then counted, ranked and joined into reports.
"""
