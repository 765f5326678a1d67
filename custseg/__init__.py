"""Customer segmentation on Spark.

Invoice lines become a recency / frequency / monetary (RFM) table per
customer, the table is standardised and clustered with k-means, and the
segments are profiled, valued and turned into product recommendations.
Everything is expressed with DataFrames so that Catalyst plans the work and
it scales with the cluster.
"""
