"""Models of wallet behaviour, trained with Spark MLlib."""
