"""Topic categories of the news portal."""

# The four class labels; a class's code is its index in this tuple.
CLASSES = ("Ciências", "Eventos", "Informes", "Vagas")

# Class labels for cluster ids 0 to 3 in each stored clustering.
CLUSTER_CLASSES = {
    "kmeans": ("Vagas", "Ciências", "Eventos", "Informes"),
    "kmeans_pca": ("Informes", "Vagas", "Eventos", "Ciências"),
}
