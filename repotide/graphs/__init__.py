"""Graph analytics: commit history, fork networks, identity resolution, PageRank and communities."""
