"""K-means, Gaussian mixture, Ward and DBSCAN clustering.

Each algorithm takes a materialized DataFrame of points with a unique ``customer_id`` and coordinates
``x``, ``y`` and ``z``. It returns those rows with ``cluster_id`` added, so no join back is needed.
"""
