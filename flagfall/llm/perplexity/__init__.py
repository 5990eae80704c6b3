"""Document scoring with a modified Kneser-Ney n-gram model trained on the cluster."""
