"""Friend graph analytics: community detection, centrality and social influence."""
