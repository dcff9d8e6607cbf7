from tests.conftest import sf_dir, spark

__all__ = ["sf_dir", "spark"]
