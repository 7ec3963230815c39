"""Jobs: operators composed into the drift monitor, training, serving and preparation runs."""
