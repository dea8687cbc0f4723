"""DataFrame -> DataFrame operators; each works on batch and, where Spark allows, stream inputs."""
