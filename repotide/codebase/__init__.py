"""File and author metrics per repository, computed from deduplicated commits."""
