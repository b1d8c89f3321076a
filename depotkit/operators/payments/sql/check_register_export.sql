-- The exported files hold the register unchanged.
SELECT * FROM ${check_register}
